"""Detect rows that describe the same trip: exact duplicates and charges reversed by a refund."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_label, month_start
from tripsieve.functions.numbers import is_finite_sql
from tripsieve.operators.joins import lookup_join
from tripsieve.operators.validation import violates_any_sql
from tripsieve.runtime import checkpoint
from tripsieve.spec import Rule

_RIDE_KEY = ["vendor_id", "pickup_ts", "dropoff_ts"]

# Filtering out unique rows first saves a shuffle for them but adds one for duplicates, so it is
# only done where a key has at most this many rows on average.
_MOST_ROWS_PER_VALUE = 1.25


def find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], file_col: str
) -> DataFrame:
    """Return the duplicated keys with their ``copies``, ``files`` and ``first_file``.

    ``df`` is scanned two or three times, so it should be materialized or cheap to recompute.
    """
    return (
        _filter_duplicate_candidates(df, key_cols)
        .groupBy(*key_cols, file_col)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("copies"),
            F.count(file_col).alias("files"),
            F.min(file_col).alias("first_file"),
        )
        .filter("copies > 1")
    )


def count_redelivered_rows(
    df: DataFrame, key_cols: Sequence[str], file_col: str, loaded_at_col: str
) -> DataFrame:
    """Count each file's ``shared_records`` per ``first_file``, along with its ``total_records``.

    Each key is attributed to the earliest loaded file that contains it, with ties broken by file
    name. Other files containing the key are compared with that file only, which avoids a pairwise
    explosion when a key appears in thousands of files.
    """
    key_origins = df.groupBy(F.struct(*key_cols).alias("_value")).agg(
        F.min(F.struct(loaded_at_col, file_col))[file_col].alias("first_file"),
        (F.min(file_col) != F.max(file_col)).alias("shared"),
    )
    shared_keys = key_origins.filter("shared").drop("shared")
    overlap_counts = checkpoint(
        lookup_join(
            df.withColumn("_value", F.struct(*key_cols)),
            shared_keys,
            ["_value"],
            "left",
        )
        .groupBy(file_col, "first_file")
        .agg(F.count("*").alias("shared_records"))
    )
    totals = overlap_counts.groupBy(file_col).agg(
        F.sum("shared_records").alias("total_records")
    )
    return overlap_counts.filter(F.col("first_file") != F.col(file_col)).join(
        totals, file_col
    )


def match_refunds(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match negative amounts to approved charges by vendor, timestamps and absolute amount."""
    refund_keys = (
        trips.filter("total_amount < 0")
        .select(F.xxhash64(*_RIDE_KEY).alias("_ride"))
        .distinct()
    )
    hashed_trips = trips.withColumn("_ride", F.xxhash64(*_RIDE_KEY))
    candidates = lookup_join(hashed_trips, refund_keys, ["_ride"], "left_semi")
    matches = _count_charges_and_refunds(candidates, rules).filter("refunds > 0")
    return matches.withColumnRenamed("amount", "refund_amount")


def net_monthly_average(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each month's approved trip count and mean amount, net of refunds and duplicates.

    Refunds are applied first, so a ride charged twice and refunded once counts once. Remaining
    identical charges for a ride are duplicates. Only finite amounts count, and nothing is rounded.
    """
    return (
        _count_charges_and_refunds(trips, rules)
        .filter("charges > 0")
        .withColumn("stands", F.expr("charges > reversed_charges"))
        .groupBy(month_start("pickup_ts").alias("reference_month"))
        .agg(
            F.expr("sum(charges) AS total_trips"),
            F.expr("sum(reversed_charges) AS refunded_trips"),
            F.expr(
                "sum(charges - reversed_charges) - count_if(stands) AS repeated_trips"
            ),
            F.expr("count_if(stands) AS net_trips"),
            F.expr("sum(charges * amount) / sum(charges) AS avg_total_amount"),
            F.expr("avg(amount) FILTER (WHERE stands) AS avg_net_amount"),
        )
        .withColumn("reference_month", month_label("reference_month"))
    )


def _filter_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep all duplicate rows, and drop unique rows from hash buckets that are mostly unique.

    A window count needs only one shuffle, but sends all rows of a key to one task. To avoid skew,
    a first pass estimates which buckets are duplicate-heavy, and those pass through unfiltered
    for map-side aggregation. The estimate affects only performance, not which duplicates are found.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark hashes all NaNs to the same value, and likewise 0.0 and -0.0.
    key_hash = F.xxhash64(*key_cols)
    bucket = F.pmod(key_hash, F.lit(num_buckets))
    is_heavy = F.count("*") > _MOST_ROWS_PER_VALUE * F.approx_count_distinct(key_hash)
    heavy_buckets = (
        df.groupBy(bucket).agg(is_heavy.alias("crowded")).filter("crowded").collect()
    )
    if len(heavy_buckets) == num_buckets:
        return df
    in_heavy_bucket = bucket.isin([bucket_id for bucket_id, _ in heavy_buckets])
    key_count = F.count("*").over(Window.partitionBy(*key_cols))
    duplicates = (
        df.filter(~in_heavy_bucket)
        .withColumn("_copies", key_count)
        .filter("_copies > 1")
    )
    return duplicates.drop("_copies").unionByName(df.filter(in_heavy_bucket))


def _count_charges_and_refunds(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count refunds and approved charges per ride and amount. Each refund reverses one charge.

    Both are counted in a single aggregation instead of a join, so duplicates cannot cause fan-out.
    """
    return (
        trips.dropna(subset=_RIDE_KEY)
        .filter(is_finite_sql("total_amount"))
        .groupBy(*_RIDE_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            F.expr("count_if(total_amount < 0) AS refunds"),
            F.expr(
                f"count_if(total_amount >= 0 AND NOT {violates_any_sql(rules)}) AS charges"
            ),
        )
        .withColumn("reversed_charges", F.least("refunds", "charges"))
    )
