"""Landed payload files: listing, window from the file name, parsing and quarantine.

A landing zone holds one JSON document per entity x datasource x time window at
``<level>/<datasource>/<entity>/<from>_<until>.json``.  The files arrive either
as a table of (payload_id, raw_file, landed_at, body) rows or as the files
themselves; both give the same DataFrame shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.functions.variant import NAN_MARK
from tidysignal.session import configure_session
from tidysignal.sources.tables import read_table

PAYLOAD_COLUMNS = ["payload_id", "raw_file", "landed_at", "body"]

# A bare NaN number literal: accepted by Python's json module (as a float NaN),
# refused by strict JSON parsers.  It is rewritten to a marker number before parsing.
NAN_TOKEN = r"(?<=[\[:,])\s*NaN(?=\s*[,\]}])"


def read_payload_table(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows from the landed ``payloads`` table, spread over the cluster's cores."""
    return spread_input(read_table(spark, root, "payloads").select(*PAYLOAD_COLUMNS))


def spread_input(payloads: DataFrame) -> DataFrame:
    """Give the parse stage enough tasks to keep most cores busy.

    Payload bodies are large and parsing them is the costliest step.  A scan of
    a few large row groups may leave half of the cores idle; only then are the rows
    redistributed (by payload id).  A landing zone of many files already scans
    in parallel and is left untouched, so no shuffle of raw bodies happens at scale.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() * 2 > cores:
        return payloads
    return payloads.repartition(cores * 2, "payload_id")


def read_payload_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payload rows straight from a landing folder (every file under it, recursively).

    ``raw_file`` is the path relative to the landing folder and ``payload_id`` a
    stable 64-bit hash of it.  A missing folder gives an empty frame.
    """
    configure_session(spark)
    base = landing_dir.rstrip("/") + "/"
    try:
        raw = (
            spark.read.option("recursiveFileLookup", "true")
            .option("wholetext", "true")
            .text(landing_dir)
            .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("landed_at"))
        )
    except Exception as exc:  # an absent landing folder means nothing has landed
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "payload_id bigint, raw_file string, landed_at timestamp, body string")
    rel = F.substring_index(F.col("path"), base.lstrip("/"), -1)
    return raw.select(
        F.xxhash64(rel).alias("payload_id"), rel.alias("raw_file"), "landed_at", "body"
    )


def is_payload_file(raw_file: Column) -> Column:
    """Only files ending exactly in .json count (in-flight .json.tmp files do not)."""
    return raw_file.endswith(".json")


def file_window(raw_file: Column) -> tuple[Column, Column]:
    """(start, end) epoch seconds from a stem of exactly digits_digits, else both NULL."""
    stem_re = r"(?:^|/)([0-9]+)_([0-9]+)\.json$"
    ok = raw_file.rlike(stem_re)
    start = F.when(ok, F.regexp_extract(raw_file, stem_re, 1).try_cast("bigint"))
    end = F.when(ok, F.regexp_extract(raw_file, stem_re, 2).try_cast("bigint"))
    return F.when(end.isNotNull(), start), F.when(start.isNotNull(), end)


def path_parts(raw_file: Column) -> list[Column]:
    """level, datasource_dir and entity_dir of a landing path; all NULL when it has fewer than three folders."""
    parts = F.split(raw_file, "/")
    names = ["level", "datasource_dir", "entity_dir"]
    return [F.when(F.size(parts) >= 4, parts[i]).alias(name) for i, name in enumerate(names)]


def scan_payload_files(payloads: DataFrame) -> DataFrame:
    """Landed files that count as payloads, with the window taken from the file name."""
    start, end = file_window(F.col("raw_file"))
    return payloads.where(is_payload_file(F.col("raw_file"))).select(
        "payload_id",
        "raw_file",
        *path_parts(F.col("raw_file")),
        start.alias("raw_window_start_ts"),
        end.alias("raw_window_end_ts"),
    )


def parse_body(body: Column) -> Column:
    """Body text to VARIANT; NULL when it is not valid JSON even after NaN literals become NAN_MARK."""
    direct = F.try_parse_json(body)
    cleaned = F.try_parse_json(F.regexp_replace(body, NAN_TOKEN, NAN_MARK))
    return F.when(direct.isNotNull(), direct).otherwise(cleaned)


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payload files with their parsed document and parse status.

    Adds ``doc`` (VARIANT, NULL when unparseable), ``parse_ok``, ``is_object``
    and the file-name window.  Only files that count as payloads are kept.
    """
    start, end = file_window(F.col("raw_file"))
    doc = parse_body(F.col("body"))
    return (
        payloads.where(is_payload_file(F.col("raw_file")))
        .select(
            "payload_id",
            "raw_file",
            "landed_at",
            start.alias("raw_window_start_ts"),
            end.alias("raw_window_end_ts"),
            "body",
            doc.alias("doc"),
        )
        .withColumn("parse_ok", F.col("doc").isNotNull())
        .withColumn("is_object", F.col("parse_ok") & F.schema_of_variant("doc").startswith("OBJECT"))
    )


def quarantine_bad_payloads(payloads: DataFrame) -> DataFrame:
    """Files that cannot be read as a JSON object, with the reason (invalid_json or not_object)."""
    parsed = parsed_payloads(payloads)
    return parsed.where(~F.col("is_object")).select(
        "payload_id",
        "raw_file",
        F.when(~F.col("parse_ok"), "invalid_json").otherwise("not_object").alias("reason"),
    )
