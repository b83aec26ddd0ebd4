"""The source manifest: a table of the files expected from each feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.joins import broadcast_if_small, fits_broadcast
from tripsieve.runtime import checkpoint
from tripsieve.spec import Period

FILE_NAME_TEMPLATE = "%s_%04d-%02d.parquet"


def source_manifest(
    feeds: DataFrame, period: Period, template: str = FILE_NAME_TEMPLATE
) -> DataFrame:
    """List one expected file per feed and month, with its source URL.

    ``feeds`` has ``feed`` and ``base_url``. ``template`` formats feed, year and month.
    """
    year_months = ", ".join(f"({year}, {month})" for year, month in period.months())
    months_sql = (
        f"CAST(array({year_months}) AS ARRAY<STRUCT<year: INT, reference_month: INT>>)"
    )
    file_name = F.format_string(template, "feed", "year", "reference_month")
    return feeds.selectExpr("feed", "base_url", f"inline({months_sql})").select(
        "feed",
        "reference_month",
        file_name.alias("file_name"),
        F.concat("base_url", file_name).alias("source_url"),
    )


def extract_feed(file_name: Column | str) -> Column:
    """Extract the feed from a file name: everything before the last underscore."""
    return F.regexp_replace(file_name, r"_[^_]*\z", "")


def filter_listed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter ``files`` to those in a materialized manifest subset, and add their ``source_url``.

    ``files`` may contain binary content, so it should not be shuffled. A manifest too large to
    broadcast is therefore normalized into one row per feed and the few distinct sets of months.
    """
    manifest = manifest.select("file_name", "source_url")
    if fits_broadcast(manifest):
        return files.join(F.broadcast(manifest), "file_name")

    feed = extract_feed("file_name")
    join_keys = {"_feed": feed, "_month": F.substr("file_name", F.length(feed) + 1)}
    ends_with_name = F.expr("endswith(source_url, file_name)")
    base_url = F.left(
        "source_url",
        F.length("source_url") - F.length(_file_name_or_empty(ends_with_name)),
    )
    feeds = checkpoint(
        manifest.withColumns(join_keys)
        .groupBy("_feed", base_url.alias("_base"), ends_with_name.alias("_named"))
        .agg(F.sort_array(F.collect_set("_month")).alias("_months"))
        .withColumn("_calendar", F.xxhash64("_months"))
    )
    month_sets = checkpoint(
        feeds.selectExpr("_calendar", "explode(_months) AS _month").distinct()
    )
    return (
        files.withColumns(join_keys)
        .join(broadcast_if_small(feeds.drop("_months")), "_feed")
        .join(broadcast_if_small(month_sets), ["_calendar", "_month"], "left_semi")
        .select(
            *files.columns,
            F.concat("_base", _file_name_or_empty(F.col("_named"))).alias("source_url"),
        )
    )


def _file_name_or_empty(wanted: Column) -> Column:
    return F.when(wanted, F.col("file_name")).otherwise("")


def pending_files(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the expected files that have not landed. Corrupt files count as landed."""
    return manifest.join(
        landed_files.select("file_name"), "file_name", "left_anti"
    ).select(*manifest.columns)
