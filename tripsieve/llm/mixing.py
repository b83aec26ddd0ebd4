"""Mix sources at target weights using Pareto order sampling in pure Spark SQL.

A source whose target is 2.4 times its size contributes two full copies of every document plus a
sample of 0.4 of its words. For that sample, each document gets an inclusion probability and is
ranked by its random odds divided by its inclusion odds. The sample size is fixed in words: the
sample is the prefix of the ranking closest to that word count, so a source misses its target by
at most half a document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.llm.documents import unique_column_name
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.ordered import OrderedGroups
from tripsieve.runtime import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    The mix has ``share`` times the corpus word count and at most ``max_copies`` copies of any
    document. Inclusion probabilities are proportional to size raised to ``length_power``: 0 samples
    documents uniformly, and the default makes stubs less likely than full texts.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = 0.5
    seed: int = 0


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row the mix includes.

    ``weights`` has ``source`` and ``weight`` columns. Targets are allocated by weight and capped at
    ``max_copies`` times the source's size, and any excess is redistributed. The result has
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (words across all copies). It is deterministic regardless of partitioning.

    Null is treated as a regular source. Weights for the same source are summed, and a source with
    no positive weight gets no copies. Null and blank texts have size 0 and get no copies. Duplicate
    rows count separately; if the sample cutoff falls among them, only as many as needed are
    selected. Other columns are ignored.
    """
    sizes = checkpoint(documents.select("doc_id", *_sampling_columns(config)))
    plan_df = _add_copy_counts(sizes, _compute_quotas(sizes, weights, config), config)
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies", selected_words
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, adding a 1-based ``copy`` number."""
    quotas = _compute_quotas(
        checkpoint(documents.select(*_sampling_columns(config))), weights, config
    )
    row_col = unique_column_name(documents, "_row")
    df = documents.drop("copy").select(
        F.struct("*").alias(row_col), *_sampling_columns(config)
    )
    copy_numbers = F.slice(
        F.sequence(F.lit(1), F.lit(config.max_copies)), 1, F.col("copies")
    )
    return _add_copy_counts(df, quotas, config).select(
        f"{row_col}.*", F.explode(copy_numbers).alias("copy")
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    return [
        F.col("source"),
        size.alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    ]


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    """Left join a materialised table with one row per source, using a null-safe join key."""
    lookup = broadcast_if_small(per_source_df.withColumnRenamed("source", "_source"))
    return df.join(lookup, F.expr("source <=> _source"), "left").drop("_source")


def _sampling_weight(config: MixConfig) -> Column:
    """Return the unnormalised inclusion probability, as a decimal so that sums are exact."""
    return F.when(F.col("size") > 0, F.pow("size", config.length_power)).cast(
        "decimal(28, 3)"
    )


def _pareto_rank(config: MixConfig) -> Column:
    """Return the odds ratio Q as Q / (1 + Q), which preserves order and is 0 at probability 1."""
    relative_weight = _sampling_weight(config).cast("double") / F.col("appeal_words")
    inclusion_prob = F.least(F.col("remainder") * relative_weight, F.lit(1.0))
    draw = F.col("draw")
    numerator = draw * (1 - inclusion_prob)
    return numerator / (numerator + (1 - draw) * inclusion_prob)


def _add_copy_counts(df: DataFrame, quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``copies``: the source's full copies, plus one if the row is in the source's sample."""

    def count_copies(is_sampled: Column) -> Column:
        extra = F.when(is_sampled, 1).otherwise(0)
        return F.when(F.col("size") > 0, F.col("whole_copies") + extra).otherwise(0)

    rank = _pareto_rank(config)
    allocated_df = _join_on_source(df, quotas).withColumn(
        "copies", count_copies(rank <= F.col("last_rank"))
    )
    if quotas.filter("tie IS NOT NULL").isEmpty():
        return allocated_df

    # Duplicate rows share a rank. They are indistinguishable, so ties can be broken arbitrarily.
    is_tied = F.coalesce(rank == F.col("tie.rank"), F.lit(False))
    tiebreak_cols = {
        "queue": F.struct("source"),
        "turn": F.monotonically_increasing_id(),
    }
    tied_df = checkpoint(allocated_df.filter(is_tied).withColumns(tiebreak_cols))
    cumulative_df = OrderedGroups.of(
        tied_df, ["queue"], ["turn"], lambda x: x
    ).running_totals(["size"])
    fits_target = F.col("size_so_far") - F.col("size") / 2 <= F.col("tie.words")
    resolved_df = cumulative_df.withColumn("copies", count_copies(fits_target)).select(
        *allocated_df.columns
    )
    return allocated_df.filter(~is_tied).union(resolved_df)


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, number of full copies and sample cutoff rank."""
    targets = _compute_targets(sizes, weights, config)
    eligible_df = _join_on_source(sizes, targets).filter("size > 0 AND remainder > 0")
    ranked_df = eligible_df.withColumn("rank", _pareto_rank(config))
    return checkpoint(_join_on_source(targets, _find_cutoff_ranks(ranked_df)))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(_sampling_weight(config) * F.col("size"))
        .cast("double")
        .alias("appeal_words"),
        F.ceil(F.sqrt(F.count("*"))).alias("bands"),
    )
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    source_weights = checkpoint(
        weights.filter("weight > 0").groupBy("source").agg(weight)
    )
    sources = checkpoint(
        _join_on_source(totals, source_weights).fillna({"weight": 0.0})
    )

    size = F.col("source_size")
    cap = size * config.max_copies
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, cap, config.share), cap
    )
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    remainder = target - whole_copies * size
    quota_cols = {
        "target": target,
        "whole_copies": whole_copies,
        "remainder": remainder,
    }
    return checkpoint(sources.withColumns(quota_cols))


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Redistribute the excess from capped sources until no further source reaches its cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_estimate,) = sources.select(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_cutoff_ranks(ranked_df: DataFrame) -> DataFrame:
    """Find the rank at which each source's sample reaches its remainder, without a full sort.

    The ranks of n documents are bucketed into sqrt(n) bands. Per-band totals identify the band
    containing the cutoff, and only that band is sorted. If the cutoff falls among rows of equal
    rank, ``tie`` holds that ``rank`` and the ``words`` still needed from those rows.
    """
    banded_df = ranked_df.withColumn("band", F.floor(F.col("rank") * F.col("bands")))
    words = F.sum("size").alias("words")
    cumulative_words = F.col("so_far")

    def running_total(order_col: str) -> Column:
        return F.sum("words").over(Window.partitionBy("source").orderBy(order_col))

    bands = banded_df.groupBy("source", "band", "remainder").agg(
        words, F.max("rank").alias("top")
    )
    bands = bands.withColumn("so_far", running_total("band"))
    before_cutoff = cumulative_words < F.col("remainder")
    cutoff_bands = bands.groupBy("source").agg(
        F.min(F.when(~before_cutoff, F.col("band"))).alias("border"),
        F.max(F.when(before_cutoff, cumulative_words).otherwise(0)).alias(
            "words_before"
        ),
        F.max(F.when(before_cutoff, F.col("top"))).alias("rank_before"),
    )
    boundary_df = _join_on_source(banded_df, checkpoint(cutoff_bands)).filter(
        "band = border"
    )
    by_rank = boundary_df.groupBy(
        "source", "rank", "remainder", "words_before", "rank_before"
    )
    ranks = by_rank.agg(words, F.count("*").alias("rows"))
    ranks = ranks.withColumn("so_far", F.col("words_before") + running_total("rank"))
    words_needed = F.col("remainder") - (cumulative_words - F.col("words"))
    is_split = (
        (F.col("rows") > 1) & (words_needed > 0) & (words_needed < F.col("words"))
    )
    fits_target = ~is_split & (F.col("words") / 2 <= words_needed)
    last_rank = F.max(
        F.when(fits_target, F.col("rank")).otherwise(F.col("rank_before"))
    )
    tie = F.max(F.when(is_split, F.struct("rank", words_needed.alias("words"))))
    return checkpoint(
        ranks.groupBy("source").agg(last_rank.alias("last_rank"), tie.alias("tie"))
    )
