"""Month closeout: bring the long table and QA of one closed calendar month to a complete state."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.operators import qa as Q
from tidysignal.plans.load_plan import plan_load_windows
from tidysignal.plans.long_table import long_table
from tidysignal.plans.panels import write_panels
from tidysignal.plans.reports import qa_report_lines, write_report

DATA_END = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)  # end of the loaded history, the usual run date


def month_window(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """[first day 00:00, first day of the next month) in UTC."""
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def previous_month(day: dt.datetime) -> tuple[int, int]:
    return (day.year - 1, 12) if day.month == 1 else (day.year, day.month - 1)


def check_month(year: int, month: int, run_date: dt.datetime, allow_current: bool = False) -> None:
    """Refuse a future month always, and the current month unless allowed."""
    if not 1 <= month <= 12 or calendar.monthrange(year, month)[1] < 28:
        raise ValueError(f"not a calendar month: {year}-{month}")
    current = (run_date.year, run_date.month)
    if (year, month) > current:
        raise ValueError(f"refusing a future month: {year:04d}-{month:02d}")
    if (year, month) == current and not allow_current:
        raise ValueError(f"refusing the current month {year:04d}-{month:02d} (not closed yet)")


def closing_month(month: str | None, run_date: dt.datetime, allow_current: bool = False) -> tuple[dt.datetime, dt.datetime]:
    """Window of the month to close: ``month`` (YYYY-MM), by default the one before the run date."""
    year, mon = (int(p) for p in month.strip().split("-")) if month else previous_month(run_date)
    check_month(year, mon, run_date, allow_current)
    return month_window(year, mon)


def _long_of(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return long_table(spark, root, (int(start.timestamp()), int(end.timestamp())))


def close_month(
    spark: SparkSession, root: str, month: str | None = None, allow_current: bool = False, run_date: dt.datetime = DATA_END
) -> DataFrame:
    """Long-table rows of one calendar month (default: the month before the run date).

    Only series overlapping the month are expanded, and only their points inside it.
    """
    return _long_of(spark, root, *closing_month(month, run_date, allow_current))


def closeout_run(
    spark: SparkSession,
    root: str,
    out_dir: str,
    month: str | None = None,
    allow_current: bool = False,
    load: bool = True,
    build: bool = True,
    qa: bool = True,
    run_date: dt.datetime = DATA_END,
) -> dict[str, str]:
    """Plan the month's loads, rebuild its long rows and panels and rerun QA on them; each step can be skipped.

    ``<out_dir>/long`` holds all closed months, partitioned by ``month``: closing
    one replaces its rows and leaves the others as they lie.  The other results
    are in a folder of the month.  Without the build there is no QA.
    """
    start, end = closing_month(month, run_date, allow_current)
    name = f"{start:%Y-%m}"
    out, base = out_dir.rstrip("/"), f"{out_dir.rstrip('/')}/{name}"
    written = {}
    if load:
        written["load_plan"] = f"{base}/load_plan"
        plan_load_windows(spark, root, start, end, incremental=False).write.mode("overwrite").parquet(written["load_plan"])
    if not build:
        return written
    written["long"] = f"{out}/long"
    rows = _long_of(spark, root, start, end).withColumn("month", F.lit(name))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(written["long"])
    stored = spark.read.schema(rows.schema).parquet(written["long"]).where(F.col("month") == name).drop("month")
    written["panels"] = f"{base}/panels"
    write_panels(stored, written["panels"])
    if qa:
        written["qa_summary"], written["qa_report"] = f"{base}/qa_summary", f"{base}/qa_report"
        Q.series_qa(stored).write.mode("overwrite").parquet(written["qa_summary"])
        write_report(qa_report_lines(spark.read.parquet(written["qa_summary"])), written["qa_report"])
    return written
