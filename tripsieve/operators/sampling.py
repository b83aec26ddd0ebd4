"""Deterministic random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame, by: str, size: int, seed: int, count_col: str
) -> DataFrame:
    """Sample ``size`` rows per non-null stratum without replacement, and add the stratum's count.

    Each row gets a random exponential sort key, and the rows with the smallest keys are selected.
    Keys are derived from a hash of the seed and the row's values, so the sample is unaffected by
    row order or task retries. Duplicate rows are separate candidates, but only their ``size``
    smallest keys are generated: the gaps between the sorted keys of ``n`` rows are independent
    exponentials with rates ``n``, ``n - 1`` and so on (Renyi, 1953).
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    uniform_sql = (
        "(shiftrightunsigned(xxhash64(_identity, {0}), 12) + 0.5D) / pow(2, 52)"
    )
    gap_sql = f"-ln({uniform_sql}) / (_copies - {{0}})"
    sort_key_sql = (
        f"if(_copy = 0, {gap_sql.format('0L')},"
        f" aggregate(sequence(0L, _copy), 0D, (time, n) -> time + {gap_sql.format('n')}))"
    )
    # Spark applies the per-stratum row limit within each task before the shuffle.
    sample_window = Window.partitionBy(by).orderBy("_time", "_identity")
    sampled_df = (
        row_counts.withColumn("_identity", row_hash)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(0L, least(_copies, {size}) - 1))")
        )
        .withColumn("_time", F.expr(sort_key_sql))
        .withColumn("_place", F.row_number().over(sample_window))
        .filter(f"_place <= {size}")
    )
    stratum_counts = row_counts.groupBy(by).agg(F.sum("_copies").alias(count_col))
    other_cols = (name for name in df.columns if name != by)
    return sampled_df.join(stratum_counts, by).select(by, count_col, *other_cols)
