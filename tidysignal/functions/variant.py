"""Type tests and conversions on VARIANT values parsed from JSON payloads.

A JSON value's kind is read from ``schema_of_variant``; casting first would be
wrong because a JSON ``true`` casts to 1.0 and the text ``"12.5"`` casts to 12.5,
while only real JSON numbers count as numbers here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for NaN, which VARIANT cannot hold: the largest double.  It counts as a number and as data; its value is NULL.
NAN_MARK = "1.7976931348623157E308"

NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def kind(v: Column) -> Column:
    """One of null, boolean, string, number, array, object (SQL NULL when absent)."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "STRING", "string")
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return s.isin(*NUMBER_KINDS) | s.startswith("DECIMAL")


def is_null_or_number(v: Column) -> Column:
    """A measure member: JSON null or a JSON number (booleans are not numbers)."""
    s = F.schema_of_variant(v)
    return (s == "VOID") | s.isin(*NUMBER_KINDS) | s.startswith("DECIMAL")


def as_array(v: Column) -> Column:
    """The elements of a JSON list, NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """The members of a JSON object as a key-sorted map, NULL for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def member(v: Column, key: str) -> Column:
    """A member of an object as VARIANT: SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def member_list(v: Column, key: str) -> Column:
    """The elements of a member that is a JSON list, NULL for anything else; copies them once, not twice."""
    return F.try_variant_get(v, f"$.{key}", "array<variant>")


def member_object(v: Column, key: str) -> Column:
    """The members of a member that is a JSON object, NULL for anything else; copies them once, not twice."""
    return F.try_variant_get(v, f"$.{key}", "map<string,variant>")


def as_text(v: Column) -> Column:
    """Text of a scalar the way a label shows it: True/False, None, digits or the string."""
    s = F.schema_of_variant(v)
    return (
        F.when(s == "VOID", F.lit("None"))
        .when(s == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def as_bigint(v: Column) -> Column:
    """Integer value; integer-valued text such as "600" is accepted, anything else NULL."""
    return F.try_variant_get(v, "$", "bigint")


# JSON string literals, blanked before a list is searched for data.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# After blanking strings, a digit (a number), true/false, or an object with a
# member ({"" ...) is data; nulls, empty lists and empty objects are not.
_DATA_TOKEN = r'[0-9]|true|false|\{""'


# Type texts of values that carry data whatever they hold: numbers, booleans, objects with a member, and lists with one of these.
_DATA_TYPE = rf"^(?:ARRAY<)?(?:BOOLEAN|DECIMAL|{'|'.join(NUMBER_KINDS)}|OBJECT<[^>])"


def has_data(v: Column) -> Column:
    """Coverage rule: numbers and booleans carry data, strings and nulls do not,
    an object carries data when it has a member, a list when any element does,
    at any nesting depth.

    The type text decides most values with one look.  Other lists, nested or of
    mixed elements, are tested on their JSON text with string contents blanked:
    what is left holds a digit, ``true``/``false`` or a non-empty object exactly
    when some element at some depth carries data.
    """
    s = F.schema_of_variant(v)
    blanked = F.regexp_replace(F.to_json(v), _JSON_STRING, '""')
    return F.coalesce(
        F.when(s.rlike(_DATA_TYPE), F.lit(True))
        .when(s.isin("VOID", "STRING", "OBJECT<>"), F.lit(False))
        .when(s.startswith("ARRAY"), blanked.rlike(_DATA_TOKEN))
        .otherwise(F.lit(True)),
        F.lit(False),
    )
