"""Expansion of heterogeneous point values into tidy (metric, value, variant) rows.

A point is null, a number, a list of items, an object or another scalar.  Lists
give rows per item; objects give one row per numeric measure, where the
measures are the members of an ``agg_values`` object when there is one and the
numeric (or null) members otherwise, and the remaining members are dimensions
that name the series variant and are kept as canonical JSON for lineage.

All of it is built-in expressions evaluated where the payload was read: no
Python, no shuffle.  Points are first exploded into items and items into
measures; values are then cast and named in flat, code-generated expressions, so
a job computes only the columns it uses.  Higher-order functions, which Spark
interprets, only sort the members of an object into measures and dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.functions import variant as V

EMPTY_JSON = "{}"

# Lineage text for points that hold a value of an unexpected type.
RAW_TYPE_JSON = {
    "string": '{"raw_type":"str"}',
    "boolean": '{"raw_type":"bool"}',
    "array": '{"raw_type":"list"}',
}


def _is_measure_type(t: Column) -> Column:
    """Type text of a measure value: JSON null or a JSON number (not boolean)."""
    return (t == "VOID") | t.isin(*V.NUMBER_KINDS) | t.startswith("DECIMAL")


def _label_text(value: Column) -> Column:
    """Text of a dimension value for labels: True/False, None, digits or the string itself; NULL for an object or a list."""
    t = F.schema_of_variant(value)
    text = F.replace(F.try_variant_get(value, "$", "string"), F.lit(V.NAN_MARK), F.lit("nan"))
    return (
        F.when(t == "STRING", text)  # nearly all are, and are told by the first look at the type
        .when(t == "VOID", F.lit("None"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), "True").otherwise("False"))
        .when(~(t.startswith("ARRAY") | t.startswith("OBJECT")), text)
    )


def _is_measure(value: Column) -> Column:
    """Whether a member is a measure; the first letters tell its type, so that it is looked up once."""
    return F.substring(F.schema_of_variant(value), 1, 3).isin("VOI", "DEC", *[kind[:3] for kind in V.NUMBER_KINDS])


def _agg_values(item: Column) -> Column:
    """The members of an item's ``agg_values``, NULL unless that is an object."""
    return V.member_object(item, "agg_values")


def _dimensions(members: Column, agg: Column) -> Column:
    """The members of an object that are no measures, as a map; beside ``agg_values`` all are dimensions."""
    return F.when(agg.isNotNull(), F.map_filter(members, lambda k, v: k != "agg_values")).otherwise(
        F.map_filter(members, lambda k, v: ~_is_measure(v))
    )


def variant_label_of(dims: Column, item_pos: Column) -> Column:
    """Label of a map of dimensions: sanitize(key)=sanitize(text) parts joined by '__', sorted by key.

    Members whose value is an object or a list are skipped; with no part left, or
    no map, the label is item=<item_pos>.
    """
    texts = F.transform(F.map_entries(dims), lambda e: F.struct(e["key"].alias("k"), _label_text(e["value"]).alias("text")))
    parts = F.transform(texts, lambda d: F.when(d["text"].isNotNull(), F.concat(T.sanitize(d["k"]), F.lit("="), T.sanitize(d["text"]))))
    joined = F.array_join(parts, "__")  # leaves out the parts that are NULL
    named = F.filter(F.array(joined), lambda label: label != "")  # an array, so that the label is made once
    return F.coalesce(F.get(named, F.lit(0)), F.concat(F.lit("item="), item_pos.cast("string")))


def dimension_json_of(dims_json: Column) -> Column:
    """Canonical JSON of dimensions from their plain JSON, whose keys are sorted at every depth: compact, ASCII only."""
    return F.replace(T.escape_non_ascii(dims_json), F.lit(V.NAN_MARK), F.lit("NaN"))


def _repeats(names: Column, n: Column) -> Column:
    """Whether some of ``n`` names are equal; a single one is not looked at."""
    return F.coalesce((n > 1) & (F.size(F.array_distinct(names)) < n), F.lit(False))


def expand_points(points: DataFrame) -> DataFrame:
    """Point rows (from explode_points) to one row per (item, measure).

    ``point_shape`` is scalar, list (non-empty) or object.  An object without a
    measure gives one null row.  ``key_pos`` numbers the rows of one item from 0.
    ``point_repeats`` marks rows that may repeat inside their point: items of a
    list with the same label, or measures whose names become the same.  Only
    such rows can be exact repeats inside one series.
    """
    listed = F.col("point_shape") == "list"
    typed = points.withColumn("elements", V.as_array(F.col("point"))).withColumn("members", V.as_object(F.col("point")))
    n_items = F.size("elements")
    shape = F.when(n_items > 0, F.lit("list")).when(F.col("members").isNotNull(), F.lit("object")).otherwise(F.lit("scalar"))
    # Only lists with several items, of which one is an object, can have equal labels.
    labels = F.transform("elements", lambda x, i: variant_label_of(_dimensions(V.as_object(x), _agg_values(x)), i))
    may_repeat = (n_items > 1) & F.schema_of_variant("point").rlike("^ARRAY<(OBJECT|VARIANT)")
    shaped = typed.withColumn("point_shape", shape).withColumn("items_repeat", F.when(may_repeat, _repeats(labels, n_items)).otherwise(F.lit(False)))

    items = shaped.select("*", F.posexplode_outer("elements").alias("at", "element")).drop("elements")
    items = items.withColumn("item", F.when(listed, F.col("element")).otherwise(F.col("point")))
    items = items.withColumn("members", F.when(listed, V.as_object(F.col("element"))).otherwise(F.col("members"))).drop("point", "element")
    is_object = F.col("members").isNotNull()
    # The type text of an object names all its members, so it is made for other items only.
    items = items.withColumn("item_type", F.when(~is_object, F.schema_of_variant("item"))).withColumn("item_pos", F.coalesce("at", F.lit(0)))
    items = items.withColumn("agg", F.when(is_object, _agg_values(F.col("item"))))
    kind = F.when(F.col("agg").isNotNull(), F.lit("agg_values")).when(is_object, F.lit("keyed_object")).otherwise(F.lit("scalar"))
    parts = items.withColumn("item_kind", kind).withColumn("dims", F.when(is_object, _dimensions(F.col("members"), F.col("agg"))))
    measures = F.filter(F.map_entries(F.coalesce("agg", "members")), lambda e: _is_measure(e["value"]))
    parts = parts.withColumn("measures", F.when(is_object, measures)).drop("members", "agg")
    is_object = F.col("item_kind") != "scalar"
    names = F.transform("measures", lambda e: T.sanitize(e["key"]))
    named = (
        parts.withColumn("label", F.when(is_object, variant_label_of(F.col("dims"), F.col("item_pos"))))
        .withColumn("dims_json", F.when(is_object, F.to_json("dims")))
        .withColumn("point_repeats", F.col("items_repeat") | _repeats(names, F.size("measures")))
        .drop("dims", "items_repeat")
    )

    rows = named.select("*", F.posexplode_outer("measures").alias("nth", "measure"))
    base, item_type, measure = F.col("metric_base"), F.col("item_type"), F.col("measure")
    number = _is_measure_type(item_type) & (item_type != "VOID")
    raw_type = (
        F.when(item_type == "STRING", F.lit(RAW_TYPE_JSON["string"]))
        .when(item_type == "BOOLEAN", F.lit(RAW_TYPE_JSON["boolean"]))
        .when(listed & item_type.startswith("ARRAY"), F.lit(RAW_TYPE_JSON["array"]))
        .otherwise(F.lit(EMPTY_JSON))
    )
    fields = {
        "item_pos": F.col("item_pos"),
        "key_pos": F.coalesce("nth", F.lit(0)),
        "metric": F.when(measure.isNotNull(), F.concat(base, F.lit("__"), T.sanitize(measure["key"])))
        .when(listed & number, F.concat(base, F.lit("__item")))
        .otherwise(base),
        "value": F.when(measure.isNotNull(), F.try_variant_get(measure["value"], "$", "double")).when(
            number, F.try_variant_get("item", "$", "double")
        ),
        "series_variant": F.when(is_object, F.col("label"))
        .when(listed, F.concat(F.lit("item="), F.col("item_pos").cast("string")))
        .otherwise(F.lit("")),
        "source_fields_json": F.when(is_object, dimension_json_of(F.col("dims_json"))).otherwise(raw_type),
        "item_kind": F.col("item_kind"),
    }
    keep = [c for c in points.columns if c != "point"] + ["point_shape", "point_repeats"]
    out = rows.select(*keep, *[expr.alias(name) for name, expr in fields.items()])
    return out.withColumn("value", F.nullif("value", F.lit(float(V.NAN_MARK))))
