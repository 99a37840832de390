"""Series objects inside payload documents, their typed headers and time index.

Everything here is narrow: each payload row expands into its own series and
points inside the task that read it, so no shuffle happens before the
de-duplication step.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidysignal.functions import text as T
from tidysignal.functions import variant as V
from tidysignal.sources.payloads import parse_body

# Keys an object must hold (present, even if null) to count as a series.
SERIES_KEYS = ("entityType", "entityCode", "datasource", "from", "until", "step", "values")

# Levels below ``data`` searched by expressions.  Payloads put series at depth 2
# (a list of lists); wrappers add one or two levels.
SEARCH_DEPTH = 6


def _is_series(node: Column) -> Column:
    cond = None
    for key in SERIES_KEYS:
        present = V.member(node, key).isNotNull()
        if key == "values":  # taking a member copies it, so long lists are known by their first element
            present = V.member(node, "values[0]").isNotNull() | present
        cond = present if cond is None else (cond & present)
    return F.coalesce(cond, F.lit(False))


def _children(node: Column) -> Column:
    """Members of an object (key order) or elements of a list; empty for scalars."""
    return F.coalesce(
        V.as_array(node),
        F.map_values(V.as_object(node)),
        F.array().cast("array<variant>"),
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def _parts(node: Column) -> Column:
    """The children of a node, each with whether it is a series and whether it has siblings in an object."""
    in_object = F.coalesce(F.size(V.as_object(node["n"])) > 1, F.lit(False)) | node["o"]
    return _let(
        F.struct(_children(node["n"]).alias("c"), in_object.alias("o")),
        lambda p: F.transform(p["c"], lambda c: F.struct(c.alias("n"), _is_series(c).alias("s"), p["o"].alias("o"))),
    )


def _search(data: Column) -> Column:
    """The series objects down to SEARCH_DEPTH levels, and whether these are all of them in document order.

    Each step replaces every non-series node by its children and keeps series
    in place.  VARIANT sorts the members of an object by name, so series below
    an object with several members may stand in another order than in the text.
    """
    level = F.array(F.struct(data.alias("n"), _is_series(data).alias("s"), F.lit(False).alias("o")))
    for _ in range(SEARCH_DEPTH):
        level = F.flatten(F.transform(level, lambda x: F.when(x["s"], F.array(x)).otherwise(_parts(x))))
    return _let(
        level,
        lambda found: F.struct(
            F.transform(F.filter(found, lambda x: x["s"]), lambda x: x["n"]).alias("series"),
            (~F.exists(found, lambda x: F.when(x["s"], x["o"]).otherwise(F.size(_children(x["n"])) > 0))).alias("complete"),
        ),
    )


def _series_of(doc: Column) -> Column:
    """The result of :func:`_search` for a document.

    Nearly all documents hold a list of lists of series, which are taken out in
    one step: every further step would copy all their values again.
    """
    return _let(
        F.flatten(F.try_variant_get(doc, "$.data", "array<array<variant>>")),
        lambda listed: F.when(
            F.forall(listed, _is_series), F.struct(listed.alias("series"), F.lit(True).alias("complete"))
        ).otherwise(_search(V.member(doc, "data"))),
    )


def series_texts(body: str) -> list[str] | None:
    """The series objects below ``data`` at any depth, in document order; None for a text Python cannot read."""
    try:
        waiting = [json.loads(body)["data"]]
    except ValueError:
        return None
    found = []
    while waiting:
        node = waiting.pop()
        if isinstance(node, dict):
            if node.keys() >= set(SERIES_KEYS):
                found.append(json.dumps(node))
                continue
            node = list(node.values())
        if isinstance(node, list):
            waiting.extend(reversed(node))
    return found


def with_series(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``all_series``: the series objects of each document in document order, as an array of VARIANT.

    Expressions find them in documents of the usual shape.  Only the bodies of
    the others, with deep wrappers or objects of several members around their
    series, are sent to Python, which walks them to any depth.  A table that
    has its series already, such as the stored landing zone, is left as it is.
    """
    if "all_series" in parsed.columns:
        return parsed

    def walk(bodies: pd.Series) -> pd.Series:
        return bodies.map(series_texts, na_action="ignore")

    texts = F.pandas_udf(walk, ArrayType(StringType()))
    searched = parsed.withColumn("search", _series_of(F.col("doc")))
    walked = searched.withColumn("texts", texts(F.when(~F.col("search.complete"), F.col("body")))).drop("body")
    in_order = F.when(F.col("texts").isNotNull(), F.transform("texts", parse_body)).otherwise(F.col("search.series"))
    return walked.withColumn("all_series", in_order).drop("search", "texts")


def _row_header_key(series: Column) -> Column:
    """Text of the header fields every row of a series repeats (entity name excluded)."""
    h = header_fields(series)
    parts = ["entity_type", "entity_id", "datasource", "subtype", "step_seconds", "native_step_seconds"]
    return F.concat_ws("\u0001", *[h[p].cast("string") for p in parts])


def _repeated_flags(keys: Column) -> Column:
    """Per element: does its key occur more than once in the array?"""
    return F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.transform(keys, lambda k: F.lit(False))
    ).otherwise(F.transform(keys, lambda k: F.size(F.filter(keys, lambda o: o == k)) > 1))


def find_series(parsed: DataFrame) -> DataFrame:
    """One row per series object of each parseable payload: (payload_id, series_pos, series).

    ``series_repeats`` marks series whose row header (entity, datasource,
    subtype, steps) occurs more than once in the same file: only such series can
    produce rows that repeat exactly inside one file.
    """
    # No filter on is_object here: a document that is not an object has no
    # ``data`` member and yields no series, and a filter would be pushed below
    # the parse and make every body parse twice.
    found = with_series(parsed)
    flags = _repeated_flags(F.transform("all_series", _row_header_key))
    return (
        found.select(
            "payload_id",
            "landed_at",
            "raw_file",
            "raw_window_start_ts",
            "raw_window_end_ts",
            F.posexplode(F.arrays_zip(F.col("all_series").alias("series"), flags.alias("series_repeats"))).alias(
                "series_pos", "z"
            ),
        )
        .select("*", "z.series", "z.series_repeats")
        .drop("z")
        .withColumn("series_pos", F.col("series_pos").cast("int"))
    )


def find_series_objects(parsed: DataFrame) -> DataFrame:
    """Series found in each payload with the entity code and datasource as written."""
    return find_series(parsed).select(
        "payload_id",
        "series_pos",
        F.try_variant_get("series", "$.entityCode", "string").alias("entity_code"),
        F.try_variant_get("series", "$.datasource", "string").alias("datasource"),
    )


def series_period(all_series: Column) -> tuple[Column, Column]:
    """First and last point time in epoch seconds over the series of a document with step > 0; null without points."""
    spans = F.transform(
        F.filter(all_series, lambda s: _int_or_zero(s, "step") > 0),
        lambda s: F.struct(
            _int_or_zero(s, "from").alias("first"),
            _int_or_zero(s, "step").alias("step"),
            F.coalesce(F.size(V.member_list(s, "values")), F.lit(0)).alias("n"),
        ),
    )
    spans = F.filter(spans, lambda s: s["n"] > 0)
    last = F.transform(spans, lambda s: s["first"] + (s["n"] - 1) * s["step"])
    return F.array_min(F.transform(spans, lambda s: s["first"])), F.array_max(last)


def _int_or_zero(series: Column, key: str) -> Column:
    return F.coalesce(V.as_bigint(V.member(series, key)), F.lit(0).cast("bigint"))


def header_fields(series: Column) -> dict[str, Column]:
    """Typed header of a series with the defaults of the landed format (unaliased)."""
    entity_type = F.coalesce(F.try_variant_get(series, "$.entityType", "string"), F.lit(""))
    datasource = F.coalesce(
        F.nullif(F.try_variant_get(series, "$.datasource", "string"), F.lit("")), F.lit("unknown")
    )
    subtype = T.strip_blanks(F.coalesce(F.try_variant_get(series, "$.subtype", "string"), F.lit("")))
    metric_base = F.when(subtype == "", datasource).otherwise(F.concat_ws("__", datasource, T.sanitize(subtype)))
    return {
        "entity_type": entity_type,
        "entity_id": F.coalesce(F.try_variant_get(series, "$.entityCode", "string"), F.lit("")),
        "payload_entity_name": F.try_variant_get(series, "$.entityName", "string"),
        "datasource": datasource,
        "subtype": subtype,
        "metric_base": metric_base,
        "from_ts": _int_or_zero(series, "from"),
        "step_seconds": _int_or_zero(series, "step"),
        "native_step_seconds": _int_or_zero(series, "nativeStep"),
        "values": V.member_list(series, "values"),
    }


def header_columns(series: Column) -> list[Column]:
    return [expr.alias(name) for name, expr in header_fields(series).items()]


def series_with_headers(parsed: DataFrame) -> DataFrame:
    """Series rows with typed headers and their ``values`` array (NULL when not a list)."""
    found = find_series(parsed)
    return found.select(
        "payload_id",
        "landed_at",
        "series_pos",
        "raw_file",
        "raw_window_start_ts",
        "raw_window_end_ts",
        "series_repeats",
        *header_columns(F.col("series")),
    ).withColumn(
        "level",
        F.col("entity_type"),  # country and region map to themselves; other types are kept as written
    )


def series_headers(parsed: DataFrame) -> DataFrame:
    return series_with_headers(parsed).select(
        "payload_id",
        "series_pos",
        "entity_type",
        "entity_id",
        "datasource",
        "subtype",
        "metric_base",
        "from_ts",
        "step_seconds",
        "native_step_seconds",
        F.coalesce(F.size("values"), F.lit(0)).cast("bigint").alias("n_values"),
    )


MONTH = "month"


def deal_by_month(series: DataFrame, n_parts: int) -> DataFrame:
    """Series with step > 0, cut at month boundaries, with all of one entity and ``month`` in one partition.

    Rows of points made from them lie together by level, entity and month, so
    grouping them by these columns and others needs no further shuffle.  Only
    the packed values move, which take a small part of the room of their points.
    ``first_pos`` is the place of a piece in its series.
    """
    begin = F.col("from_ts")

    def month_at(pos: Column) -> Column:
        t = F.timestamp_seconds(begin + pos.cast("bigint") * F.col("step_seconds"))
        return F.year(t) * 12 + F.month(t)

    last = F.size("values") - 1
    marks = F.transform(F.sequence(F.lit(0), last), month_at)
    whole = F.array(F.struct(month_at(F.lit(0)).alias(MONTH), F.lit(0).alias("first_pos"), F.size("values").alias("n")))
    pieces = _let(
        marks,
        lambda m: F.transform(
            F.array_distinct(m),
            lambda d: F.struct(
                d.alias(MONTH),
                (F.array_position(m, d) - 1).cast("int").alias("first_pos"),
                F.size(F.filter(m, lambda x: x == d)).alias("n"),
            ),
        ),
    )
    cut = series.where((F.col("step_seconds") > 0) & (F.size("values") > 0)).select(
        "*", F.inline(F.when(month_at(F.lit(0)) == month_at(last), whole).otherwise(pieces))
    )
    packed = F.to_variant_object(F.slice("values", F.col("first_pos") + 1, F.col("n")))
    dealt = cut.withColumn("values", packed).drop("n").repartition(n_parts, "level", "entity_id", MONTH)
    return dealt.withColumn("values", V.as_array(F.col("values")))


def explode_points(series: DataFrame) -> DataFrame:
    """One row per element of ``values`` of every series with step > 0, with its timestamp."""
    first = F.col("first_pos") if "first_pos" in series.columns else F.lit(0)
    return (
        series.where(F.col("step_seconds") > 0)
        .select("*", F.posexplode("values").alias("point_pos", "point"))
        .withColumn("point_pos", (F.col("point_pos") + first).cast("int"))
        .drop("values", "first_pos")
        .withColumn(
            "timestamp_utc",
            F.timestamp_seconds(F.col("from_ts") + F.col("point_pos").cast("bigint") * F.col("step_seconds")),
        )
    )


def expand_time_index(parsed: DataFrame) -> DataFrame:
    return explode_points(series_with_headers(parsed)).select(
        "payload_id", "series_pos", "point_pos", "timestamp_utc"
    )


def point_has_data(parsed: DataFrame) -> DataFrame:
    return explode_points(series_with_headers(parsed)).select(
        "payload_id", "series_pos", "point_pos", V.has_data(F.col("point")).alias("has_data")
    )


def payload_time_bounds(parsed: DataFrame) -> DataFrame:
    """Per parseable payload: first and last time with data (step > 0 only) and any-data flag.

    Computed inside each payload row with array functions, so no shuffle is needed.
    """
    flagged = F.transform(
        F.col("all_series"),
        lambda s: F.struct(
            _int_or_zero(s, "from").alias("f"),
            _int_or_zero(s, "step").alias("st"),
            F.filter(
                F.transform(
                    F.coalesce(V.member_list(s, "values"), F.array().cast("array<variant>")),
                    lambda v, i: F.when(V.has_data(v), i),
                ),
                lambda p: p.isNotNull(),
            ).alias("pos"),
        ),
    )
    times = F.flatten(
        F.transform(
            F.filter(F.col("flagged"), lambda s: s["st"] > 0),
            lambda s: F.transform(s["pos"], lambda p: s["f"] + p.cast("bigint") * s["st"]),
        )
    )
    return (
        with_series(parsed).where("is_object")
        .select("payload_id", flagged.alias("flagged"))
        .select(
            "payload_id",
            F.array_min(times).alias("min_ts"),
            F.array_max(times).alias("max_ts"),
            F.exists("flagged", lambda s: F.size(s["pos"]) > 0).alias("any_data"),
        )
    )
