"""Label, JSON-text and time-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a path-safe label keeps; every run of other characters becomes "_".
LABEL_UNSAFE_RUN = r"[^A-Za-z0-9._=-]+"


# A label that sanitizing leaves unchanged: only safe characters, no '_' at either end.
LABEL_ALREADY_SAFE = r"^[A-Za-z0-9.=-](?:[A-Za-z0-9._=-]*[A-Za-z0-9.=-])?\z"


def sanitize(s: Column) -> Column:
    """Path-safe label: unsafe runs to '_', '_' trimmed at both ends, empty -> 'unknown'.

    Most names (measure keys, dimension values) are already safe; one match
    test lets them skip the two replacements.
    """
    replaced = F.regexp_replace(s, LABEL_UNSAFE_RUN, "_")
    trimmed = F.regexp_replace(replaced, r"^_+|_+$", "")
    full = F.coalesce(F.nullif(trimmed, F.lit("")), F.lit("unknown"))
    return F.when(s.rlike(LABEL_ALREADY_SAFE), s).otherwise(full)


def strip_blanks(s: Column) -> Column:
    """Remove surrounding white space (tabs and new lines too, not only spaces)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def series_label(metric: Column, variant: Column) -> Column:
    """Panel / QA label: the metric, or metric__variant when the variant is not empty."""
    return F.when(F.coalesce(variant, F.lit("")) == "", metric).otherwise(F.concat_ws("__", metric, variant))


# The last second of the year 9999; larger numbers are no epoch seconds.
LAST_EPOCH = 253_402_300_799

_NON_ASCII = r"[^\x{0}-\x{7F}]"


def escape_non_ascii(s: Column) -> Column:
    """Escape every non-ASCII character of JSON text as \\uXXXX (UTF-16 code units)."""
    escaped = F.array_join(
        F.transform(
            F.split(s, ""),
            lambda c: F.when(
                c.rlike(_NON_ASCII),
                F.regexp_replace(F.lower(F.hex(F.encode(c, "UTF-16BE"))), "(.{4})", r"\\u$1"),
            ).otherwise(c),
        ),
        "",
    )
    return F.when(s.rlike(_NON_ASCII), escaped).otherwise(s)


def epoch_text(epoch: Column) -> Column:
    """Epoch seconds as ISO text with a Z suffix, NULL stays NULL."""
    return F.date_format(F.timestamp_seconds(epoch), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_dateish(text: Column, end_of_day: bool = False) -> tuple[Column, Column]:
    """Parse date-ish text to a UTC timestamp.

    Returns (timestamp, parse_error).  After trimming: empty -> NULL; all digits
    -> seconds after the epoch; YYYY-MM-DD -> 00:00:00 that day (23:59:59 with
    end_of_day); an ISO date-time with Z or an offset -> converted to UTC; one
    without a zone -> taken as UTC.  Anything else gives NULL with parse_error.
    """
    s = strip_blanks(text)
    digits = s.rlike(r"^[0-9]+$")
    date_only = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    iso = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$")
    day = F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    epoch = F.try_to_number(s, F.lit("9" * 18)).cast("bigint")
    iso_norm = F.regexp_replace(F.regexp_replace(s, "Z$", "+00:00"), " ", "T")
    has_zone = iso_norm.rlike(r"[+-][0-9]{2}:?[0-9]{2}$")
    iso_ts = F.when(has_zone, F.try_to_timestamp(iso_norm)).otherwise(
        F.try_to_timestamp(F.concat(iso_norm, F.lit("+00:00")))
    )
    ts = (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("timestamp"))
        .when(digits, F.timestamp_seconds(F.when(epoch <= LAST_EPOCH, epoch)))
        .when(date_only, day + F.expr("INTERVAL 23 HOURS 59 MINUTES 59 SECONDS") if end_of_day else day)
        .when(iso, iso_ts)
    )
    error = F.when(s.isNull() | (s == ""), F.lit(False)).otherwise(ts.isNull())
    return ts, error
