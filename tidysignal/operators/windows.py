"""Load-window planning: target bounds, calendar tiling, landing paths and refinement.

Targets are catalog rows (entities x datasources), a small table; their windows
are generated per row with ``sequence``/``aggregate``, so tiling is narrow.
Only the comparisons with landed files and the request log are joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.operators.joins import lookup_join
from tidysignal.session import materialize

TARGET = ["level", "entity_id", "metric"]
DAY = 86_400


def _ts_lit(t: dt.datetime) -> Column:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(t.timestamp())))


def select_targets(catalog: DataFrame, level: str = "both", metrics=None, limit_entities: int | None = None) -> DataFrame:
    """Catalog entity-datasource pairs filtered by level and metrics, optionally the first n entities."""
    df = catalog
    if level not in ("both", None):
        df = df.where(F.col("level") == level)
    wanted = [m.strip() for m in (metrics or []) if m and m.strip()]
    if wanted and wanted != ["all"]:
        df = df.where(F.col("metric").isin(*wanted))
    cols = ["entity_type", "entity_name", "parent_country_id", "unit", "coverage_min_ts", "coverage_max_ts"]
    df = df.groupBy(*TARGET).agg(F.min_by(F.struct(*cols), F.struct(*cols)).alias("r")).select(*TARGET, "r.*")
    if limit_entities is not None:
        n = max(0, int(limit_entities))
        keep = df.select("level", "entity_id").distinct()
        if level in ("both", None):
            rank = F.row_number().over(Window.partitionBy("level").orderBy("entity_id"))
            keep = keep.withColumn("r", rank).where(F.col("r") <= n).drop("r")
        else:
            keep = keep.orderBy("entity_id").limit(n)
        df = lookup_join(df, keep, ["level", "entity_id"], "left_semi")
    return df.select(
        "level",
        "entity_type",
        "entity_id",
        F.coalesce(F.nullif(F.col("entity_name"), F.lit("")), F.col("entity_id")).alias("entity_name"),
        "parent_country_id",
        "metric",
        "unit",
        "coverage_min_ts",
        "coverage_max_ts",
    )


def last_processed(headers: DataFrame) -> DataFrame:
    """Latest loaded point time per (level, entity_id, datasource); derived metrics count for their datasource.

    A series header tells its last time, so no point is expanded.
    """
    last = F.col("from_ts") + (F.col("n_values") - 1) * F.col("step_seconds")
    return (
        headers.where((F.col("step_seconds") > 0) & (F.col("n_values") > 0))
        .groupBy(F.col("entity_type").alias("level"), "entity_id", F.col("datasource").alias("metric"))
        .agg(F.timestamp_seconds(F.max(last)).alias("last_ts"))
    )


def resolve_bounds(
    targets: DataFrame,
    last: DataFrame | None,
    start: dt.datetime | None,
    end: dt.datetime,
    incremental: bool = False,
) -> DataFrame:
    """Period to load per target; targets whose end is not after their start are dropped."""
    t = targets
    if incremental and last is not None:
        t = lookup_join(t, last, TARGET, "left")
    else:
        t = t.withColumn("last_ts", F.lit(None).cast("timestamp"))
    end_c = _ts_lit(end)
    cov_end = F.timestamp_seconds(F.col("coverage_max_ts") + DAY)
    period_end = F.when(F.col("coverage_max_ts").isNotNull(), F.least(end_c, cov_end)).otherwise(end_c)
    given = _ts_lit(start) if start is not None else None
    fallback = (
        given
        if given is not None
        else F.coalesce(F.timestamp_seconds("coverage_min_ts"), end_c - F.expr("INTERVAL 30 DAYS"))
    )
    period_start = (
        F.when(F.col("last_ts").isNotNull(), F.col("last_ts") + F.expr("INTERVAL 1 SECOND")).otherwise(fallback)
        if incremental
        else fallback
    )
    out = t.select(*TARGET, period_start.alias("period_start"), period_end.alias("period_end"))
    return out.where(F.col("period_end") > F.col("period_start"))


def month_boundaries(start: Column, end: Column) -> Column:
    """[start, b1, b2, ..., end]: each boundary one calendar month after the previous one.

    Adding a month keeps day and time and clamps to the month's last day, so a
    start on Jan 31 gives Feb 28 and then Mar 28.  The fold carries the previous
    boundary forward; the list ends at the first boundary at or after ``end``.
    """
    n = F.greatest(F.lit(1), (F.floor(F.months_between(end, start)) + 2).cast("int"))
    steps = F.aggregate(
        F.sequence(F.lit(1), n),
        F.array(start),
        lambda acc, i: F.when(F.element_at(acc, -1) >= end, acc).otherwise(
            F.concat(acc, F.array(F.element_at(acc, -1) + F.expr("INTERVAL 1 MONTH")))
        ),
    )
    return F.transform(steps, lambda b: F.least(b, end))


def tile_months(bounds: DataFrame) -> DataFrame:
    """Month windows [b_k, b_k+1) of every period, numbered from 0."""
    b = bounds.select(*TARGET, month_boundaries(F.col("period_start"), F.col("period_end")).alias("b"))
    pairs = F.arrays_zip(F.slice("b", 1, F.size("b") - 1).alias("s"), F.slice("b", 2, F.size("b")).alias("e"))
    return b.select(*TARGET, F.posexplode(pairs).alias("window_no", "w")).select(
        *TARGET,
        F.col("window_no").cast("int"),
        F.col("w.s").alias("window_start"),
        F.col("w.e").alias("window_end"),
    ).where(F.col("window_start") < F.col("window_end"))


def split_window(start: Column, end: Column, seconds: int) -> Column:
    """Sub-windows of fixed length from ``start``, the last clipped at ``end``."""
    n = F.ceil((F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(seconds)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda k: F.struct(
            k.alias("sub_no"),
            F.timestamp_seconds(F.unix_timestamp(start) + k * seconds).alias("sub_start"),
            F.least(F.timestamp_seconds(F.unix_timestamp(start) + (k + 1) * seconds), end).alias("sub_end"),
        ),
    )


def tile_fixed(windows: DataFrame, seconds: int) -> DataFrame:
    """Cut each window into fixed-length sub-windows (7 days for weeks, 86,400 s for days)."""
    return windows.where(F.col("window_start") < F.col("window_end")).select(
        *TARGET,
        "window_start",
        F.inline(split_window(F.col("window_start"), F.col("window_end"), seconds)),
    ).select(*TARGET, "window_start", F.col("sub_no").cast("int"), "sub_start", "sub_end")


def landing_path(level: Column, metric: Column, entity_id: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """(stem, raw_file) of a window: <level>/<metric>/<entity>/<start>_<end>.json, parts made path-safe."""
    stem = F.concat_ws("_", F.unix_timestamp(start).cast("string"), F.unix_timestamp(end).cast("string"))
    path = F.concat_ws("/", level, T.sanitize(metric), T.sanitize(entity_id), F.concat(stem, F.lit(".json")))
    return stem, path


def landing_paths(months: DataFrame) -> DataFrame:
    stem, path = landing_path(F.col("level"), F.col("metric"), F.col("entity_id"), F.col("window_start"), F.col("window_end"))
    return months.select(*TARGET, "window_start", "window_end", stem.alias("stem"), path.alias("raw_file"))


def existing_files(paths: DataFrame, payloads: DataFrame) -> DataFrame:
    """The planned paths that already hold a landed payload (exact, case-sensitive)."""
    planned = paths.select("raw_file").distinct()
    landed = lookup_join(payloads.select("raw_file"), planned, "raw_file", "left_semi")
    return landed.distinct().withColumn("exists", F.lit(True))


def pending_windows(paths: DataFrame, payloads: DataFrame, overwrite: bool = False) -> DataFrame:
    """Planned windows with status skipped (already landed, unless overwrite) or pending."""
    flagged = paths.join(existing_files(paths, payloads), "raw_file", "left")
    exists = F.coalesce(F.col("exists"), F.lit(False))
    status = F.when(exists & F.lit(not overwrite), F.lit("skipped")).otherwise(F.lit("pending"))
    return flagged.select(*TARGET, "window_start", "window_end", "raw_file", status.alias("status"))


def too_large_windows(request_log: DataFrame, max_response_bytes: int = 5_000_000) -> DataFrame:
    """(level, entity_id, metric, from, until) of requests whose response was too large."""
    params = F.try_parse_json(F.col("params"))
    parts = F.split(F.regexp_replace(F.col("url"), r"/+$", ""), "/")
    big = (F.col("bytes") > max_response_bytes) | (F.col("error") == "response too large")
    return (
        request_log.where(F.coalesce(big, F.lit(False)))
        .select(
            F.element_at(parts, -2).alias("level"),
            F.element_at(parts, -1).alias("entity_id"),
            F.try_variant_get(params, "$.datasource", "string").alias("metric"),
            F.try_variant_get(params, "$.from", "bigint").alias("w_from"),
            F.try_variant_get(params, "$.until", "bigint").alias("w_until"),
        )
        .distinct()
        .withColumn("too_large", F.lit(True))
    )


def _mark_large(windows: DataFrame, large: DataFrame, start: str, end: str) -> DataFrame:
    keyed = windows.withColumn("w_from", F.unix_timestamp(start)).withColumn("w_until", F.unix_timestamp(end))
    joined = keyed.join(large, [*TARGET, "w_from", "w_until"], "left")
    return joined.withColumn("too_large", F.coalesce(F.col("too_large"), F.lit(False))).drop("w_from", "w_until")


def adaptive_tiles(months: DataFrame, request_log: DataFrame, max_response_bytes: int = 5_000_000) -> DataFrame:
    """Every attempted window: months, weeks of too-large months, days of too-large weeks.

    status: split when the window was too large and was cut further, error for a
    too-large day, accepted otherwise.
    """
    large = too_large_windows(request_log, max_response_bytes)
    m = _mark_large(months.select(*TARGET, "window_start", "window_end"), large, "window_start", "window_end")
    weeks = tile_fixed(m.where("too_large").select(*TARGET, "window_start", "window_end"), 7 * DAY)
    w = _mark_large(
        weeks.select(*TARGET, F.col("sub_start").alias("window_start"), F.col("sub_end").alias("window_end")),
        large,
        "window_start",
        "window_end",
    )
    days = tile_fixed(w.where("too_large").select(*TARGET, "window_start", "window_end"), DAY)
    d = _mark_large(
        days.select(*TARGET, F.col("sub_start").alias("window_start"), F.col("sub_end").alias("window_end")),
        large,
        "window_start",
        "window_end",
    )

    def graded(df: DataFrame, grain: str, on_large: str) -> DataFrame:
        return df.select(
            *TARGET,
            F.lit(grain).alias("grain"),
            "window_start",
            "window_end",
            F.when(F.col("too_large"), F.lit(on_large)).otherwise(F.lit("accepted")).alias("status"),
        )

    return graded(m, "month", "split").unionByName(graded(w, "week", "split")).unionByName(graded(d, "day", "error"))


FINER = {"month": "week", "week": "day"}
GRAIN_SECONDS = {"week": 7 * DAY, "day": DAY}


def _cut(windows: DataFrame, grain: str) -> DataFrame:
    parts = tile_fixed(windows, GRAIN_SECONDS[grain])
    return parts.select(*TARGET, F.col("sub_start").alias("window_start"), F.col("sub_end").alias("window_end"))


def plan_windows(
    bounds: DataFrame,
    payloads: DataFrame,
    request_log: DataFrame,
    overwrite: bool = False,
    max_response_bytes: int = 5_000_000,
    grain: str = "month",
) -> DataFrame:
    """Dry-run plan: every attempted window with its grain and status planned, skipped, split or error.

    Periods are cut into windows of ``grain`` (month, week or day).  A window
    already landed is skipped unless ``overwrite``; one logged as too large is
    split into finer windows, each judged alike; a too-large day is an error.
    """
    large = too_large_windows(request_log, max_response_bytes)
    if grain == "month":
        windows = tile_months(bounds).select(*TARGET, "window_start", "window_end")
    else:
        windows = _cut(bounds.withColumnsRenamed({"period_start": "window_start", "period_end": "window_end"}), grain)
    plan = None
    while True:
        _, path = landing_path(F.col("level"), F.col("metric"), F.col("entity_id"), F.col("window_start"), F.col("window_end"))
        marked = _mark_large(windows.withColumn("raw_file", path), large, "window_start", "window_end")
        flagged = marked if overwrite else marked.join(existing_files(marked, payloads), "raw_file", "left")
        status = F.when(F.lit(False) if overwrite else F.col("exists"), "skipped").when(
            F.col("too_large"), "split" if grain in FINER else "error"
        ).otherwise("planned")
        judged = materialize(
            flagged.select(*TARGET, F.lit(grain).alias("grain"), "window_start", "window_end", "raw_file", status.alias("status"))
        )
        plan = judged if plan is None else plan.unionByName(judged)
        if grain not in FINER:
            return plan
        grain = FINER[grain]
        windows = _cut(judged.where("status = 'split'"), grain)


def load_counters(targets: DataFrame, plan: DataFrame, dry_run: bool = True) -> DataFrame:
    """Targets, planned, written, skipped, dry-run windows and errors of one load run (one row).

    Distinct targets and plan rows are tagged and counted in one aggregation.
    """
    tagged = targets.select(*TARGET).distinct().select(F.lit("target").alias("kind"), F.lit(None).cast("string").alias("status"))
    tagged = tagged.unionByName(plan.select(F.lit("window").alias("kind"), "status"))
    window = F.col("kind") == "window"
    counts = tagged.agg(
        F.count_if(F.col("kind") == "target").alias("targets"),
        F.count_if(window).alias("planned"),
        F.count_if(window & (F.col("status") == "skipped")).alias("skipped"),
        F.count_if(window & (F.col("status") == "error")).alias("errors"),
        F.count_if(window & (F.col("status") == "planned")).alias("pending"),
    )
    return counts.select(
        F.col("targets").cast("bigint"),
        F.col("planned").cast("bigint"),
        (F.lit(0) if dry_run else F.col("pending")).cast("bigint").alias("written"),
        F.col("skipped").cast("bigint"),
        (F.col("pending") if dry_run else F.lit(0)).cast("bigint").alias("dry_run"),
        F.col("errors").cast("bigint"),
    )
