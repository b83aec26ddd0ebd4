"""Skew-tolerant window functions over ordered groups of any size.

A window sorts all of a group's rows in one task, which works unless the group is skewed. Skewed
groups are range-partitioned into evenly sized blocks. One window runs within each block, a second
runs over one summary row per block, and the summaries are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.operators.joins import lookup_join, split_skewed_keys
from tripsieve.runtime import checkpoint

# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys``: unsplit groups in ``whole``, skewed ones in ``blocks``."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        """Apply ``aggregate`` to ``rows`` and build ordered groups from the result.

        Skew is detected on the first key, which ``aggregate`` must group by. Non-skewed groups
        then need only one shuffle for both the aggregation and the windows.
        """
        unskewed_df, skewed_df = split_skewed_keys(rows, keys[0], HOT_KEY_ROWS)
        aggregated_df = aggregate(unskewed_df.repartition(keys[0]))
        if skewed_df is None:
            return cls(keys, order_by, aggregated_df, None)
        # Range boundaries are sampled, so checkpoint to keep block assignments stable.
        partitioned_df = aggregate(skewed_df).repartitionByRange(*keys, *order_by)
        blocks_df = checkpoint(
            partitioned_df.withColumn("_block", F.spark_partition_id())
        )
        return cls(keys, order_by, aggregated_df, blocks_df)

    def nearest_value(
        self, value: Column, name: str, *, following: bool = False
    ) -> DataFrame:
        """Add column ``name`` with the previous non-null ``value``, or the next if ``following``.

        The sort key must be unique within a group.
        """
        direction, last_by = (F.desc, F.min_by) if following else (F.asc, F.max_by)

        def nearest_non_null(
            column: Column, partition_by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.last(column, ignorenulls=True).over(preceding_window)

        unskewed_df = self.whole.withColumn(
            name, nearest_non_null(value, self.keys, self.order)
        )
        if self.blocks is None:
            return unskewed_df

        block_keys = [*self.keys, "_block"]
        fill_values_df = (
            self.blocks.groupBy(*block_keys)
            .agg(
                last_by(value, F.when(value.isNotNull(), F.struct(*self.order))).alias(
                    "last"
                )
            )
            .select(
                *block_keys,
                nearest_non_null(F.col("last"), self.keys, ["_block"]).alias(
                    "_carried"
                ),
            )
        )
        blocks_df = self.blocks.withColumn(
            name, nearest_non_null(value, block_keys, self.order)
        )
        return unskewed_df.unionByName(
            lookup_join(blocks_df, fill_values_df, block_keys, "inner")
            .withColumn(name, F.coalesce(name, "_carried"))
            .drop("_block", "_carried")
        )

    def running_totals(self, count_cols: Sequence[str]) -> DataFrame:
        """Add the running sum ``<count>_so_far`` (ties included) and group ``<count>_total``."""
        unskewed_df = _with_totals(self.whole, self.keys, self.order, count_cols)
        if self.blocks is None:
            return unskewed_df

        block_keys = [*self.keys, "_block"]
        block_sums_df = self.blocks.groupBy(*block_keys).agg(
            *(F.sum(c).alias(c) for c in count_cols)
        )
        offsets_df = _with_totals(
            block_sums_df, self.keys, ["_block"], count_cols
        ).select(
            *block_keys,
            *(
                (F.col(f"{c}_so_far") - F.col(c)).alias(f"{c}_before")
                for c in count_cols
            ),
            *(f"{c}_total" for c in count_cols),
        )
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        running_sums = {
            f"{c}_so_far": F.col(f"{c}_before") + F.sum(c).over(block_window)
            for c in count_cols
        }
        blocks_df = lookup_join(
            self.blocks, offsets_df, block_keys, "inner"
        ).withColumns(running_sums)
        return unskewed_df.unionByName(blocks_df.select(*unskewed_df.columns))


def _with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in count_cols}
        | {f"{name}_total": F.sum(name).over(full_window) for name in count_cols}
    )
