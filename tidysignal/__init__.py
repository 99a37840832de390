"""Spark-native engine for internet-outage signal panels.

Landed JSON payloads about many entities (countries and their regions) are
expanded into a tidy long table of signal points, enriched from the entity and
datasource listings, de-duplicated deterministically, pivoted into wide panels
and summarised per series for data quality.  Load windows are planned from the
catalog, the coverage of landed data and the loader's request log.

Everything on the data path is expressed with DataFrame / SQL built-ins so that
Catalyst plans it and whole-stage code generation runs it.
"""

from tidysignal.session import configure_session

__all__ = ["configure_session"]
