"""Group near-duplicate records: the same event resubmitted with slightly different timestamps.

Two records are linked if their keys are equal and both their start and end times are within a
tolerance. Groups are the connected components, computed without enumerating record pairs:

1. Records are bucketed into a grid whose cells are one tolerance wide in start (``x``) and
   end (``y``). All records in a cell are linked, and links extend only to adjacent cells.
2. Adjacent cells are linked by comparing their bounding boxes. The few diagonal neighbours that
   remain ambiguous are resolved by a sweep over their records.
3. Components are contracted within each day, and then across day boundaries.

Each task handles at most one key's cells for one day, or its day-boundary cells, regardless of
how many records they contain. The number of steps is independent of the length of a chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.clock import epoch_micros, from_epoch_micros
from tripsieve.operators.components import contract_components_by_block
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.runtime import checkpoint

_CELL = ["cell_x", "cell_y"]


def resubmission_groups(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return groups of two or more linked records, excluding rows with a null key or timestamp.

    Each group has its keys, the ``first_start`` and ``first_end`` of its earliest record, its
    ``last_start`` and its number of ``records``.
    """
    if not timedelta(0) < tolerance <= timedelta(minutes=30):
        raise ValueError("the tolerance must be positive and at most half an hour")
    width = tolerance // timedelta(microseconds=1)
    cells_per_day = timedelta(days=1) // tolerance

    points_df = _place(
        df.dropna(subset=[*keys, start_col, end_col]), keys, start_col, end_col, width
    )
    cells_df = checkpoint(_non_isolated_cells(points_df, keys, width, cells_per_day))
    edges_df = _build_cell_edges(points_df, cells_df, keys)

    # Represent each cell as a self-loop that holds its aggregates.
    graph_df = cells_df.selectExpr(
        *keys,
        "day",
        "id AS node",
        "id AS link",
        "records",
        f"struct(cell_x * {width} + min_x AS x, cell_y * {width} + first_y AS y) AS earliest",
        f"cell_x * {width} + max_x AS latest",
    ).unionByName(edges_df, allowMissingColumns=True)

    # Day-boundary cells have negative IDs, so a component can extend into another day if and only
    # if its minimum ID is negative. Only those components of a key need to be co-located.
    daily_graph_df = contract_components_by_block(graph_df, [*keys, "day"])
    partial_groups_df = _merge_group_summaries(
        daily_graph_df, [*keys, "node", F.expr("if(link < 0, link, node) AS link")]
    )
    groups_df = _merge_group_summaries(
        contract_components_by_block(
            partial_groups_df, [*keys, F.expr("greatest(node, -1)")]
        ),
        [*keys, "node"],
    )
    return groups_df.filter("records > 1").select(
        *keys,
        from_epoch_micros(F.col("earliest.x")).alias("first_start"),
        from_epoch_micros(F.col("earliest.y")).alias("first_end"),
        from_epoch_micros(F.col("latest")).alias("last_start"),
        "records",
    )


def _place(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, width: int
) -> DataFrame:
    """Assign each record to a grid cell and compute its ``x`` and ``y`` offsets within it."""
    micros_df = df.select(
        *keys, epoch_micros(start_col).alias("x"), epoch_micros(end_col).alias("y")
    )
    return micros_df.selectExpr(
        *keys,
        *(
            f"({axis} - pmod({axis}, {width})) DIV {width} AS cell_{axis}"
            for axis in "xy"
        ),
        *(f"pmod({axis}, {width}) AS {axis}" for axis in "xy"),
    )


def _non_isolated_cells(
    points_df: DataFrame, keys: Sequence[str], width: int, cells_per_day: int
) -> DataFrame:
    """Aggregate cells and assign IDs, dropping single-record cells with no neighbour in ``x``."""
    cells_df = points_df.groupBy(*keys, *_CELL).agg(
        F.expr("count(*) AS records"),
        F.expr(f"min(x * {width} + y) DIV {width} AS min_x"),
        F.expr(f"min(x * {width} + y) % {width} AS first_y"),
        F.expr("max(x) AS max_x"),
        F.expr("min(y) AS min_y"),
        F.expr("max(y) AS max_y"),
    )
    cells_df = cells_df.selectExpr(
        "*", f"cell_x - pmod(cell_x, {cells_per_day}) AS day"
    )
    window = Window.partitionBy(*keys, "day").orderBy("cell_x")
    # The window covers one day, so assume there is a neighbour just outside each day boundary.
    has_neighbour = (
        "records > 1 OR coalesce(before, day - 1) >= cell_x - 1"
        f" OR coalesce(after, day + {cells_per_day}) <= cell_x + 1"
    )
    return (
        cells_df.withColumns(
            {
                "before": F.lag("cell_x").over(window),
                "after": F.lead("cell_x").over(window),
            }
        )
        .filter(has_neighbour)
        .drop("before", "after")
        .withColumn(
            "id",
            F.expr("(monotonically_increasing_id() + 1) * if(cell_x = day, -1, 1)"),
        )
    )


def _build_cell_edges(
    points_df: DataFrame, cells_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return (``node``, ``link``) edges between linked cells, with the earlier cell's ``day``.

    A record in the next cell along an axis is within tolerance if its offset is not greater.
    """
    steps_sql = "inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (step_x, step_y)"
    near_df = cells_df.selectExpr("*", steps_sql).alias("near")
    far_df = cells_df.alias("far")
    is_adjacent = [F.col(f"near.{key}") == F.col(f"far.{key}") for key in keys] + [
        F.expr(f"near.cell_{axis} + step_{axis} = far.cell_{axis}") for axis in "xy"
    ]

    def compare_bounds(axis: str, far_func: str, near_func: str) -> str:
        bounds = f"step_{axis} * {{0}}.min_{axis}, step_{axis} * {{0}}.max_{axis}"
        return f"{far_func}({bounds.format('far')}) <= {near_func}({bounds.format('near')})"

    is_candidate = " AND ".join(
        compare_bounds(axis, "least", "greatest") for axis in "xy"
    )
    all_match_on_one_axis = " OR ".join(
        compare_bounds(axis, "greatest", "least") for axis in "xy"
    )
    pairs_df = checkpoint(
        near_df.join(far_df, is_adjacent)
        .filter(is_candidate)
        .selectExpr(
            *(f"near.{name}" for name in (*keys, *_CELL, "day")),
            "near.id AS node",
            "far.id AS link",
            "step_y",
            f"{all_match_on_one_axis} AS certain",
        )
    )
    edge_cols = [*keys, "day", "node", "link"]
    edges_df = pairs_df.filter("certain").select(*edge_cols)
    ambiguous_df = pairs_df.filter("NOT certain")
    if ambiguous_df.isEmpty():
        return edges_df
    return edges_df.unionByName(_settle(points_df, ambiguous_df, keys, edge_cols))


def _settle(
    points_df: DataFrame,
    ambiguous_df: DataFrame,
    keys: Sequence[str],
    edge_cols: Sequence[str],
) -> DataFrame:
    """Keep diagonal cell pairs where a record from each cell is within tolerance on both axes.

    The sweep processes one row per distinct ``x`` offset, so its size is bounded by the cell width.
    """
    endpoints_df = ambiguous_df.selectExpr(
        *edge_cols,
        "step_y",
        "inline(array(struct(cell_x, cell_y, false AS is_far),"
        " struct(cell_x + 1 AS cell_x, cell_y + step_y AS cell_y, true AS is_far)))",
    )
    # Plain equality would push null checks below the join, each recomputing the record's cell.
    same_cell = [
        F.equal_null(f"point.{name}", f"side.{name}") for name in (*keys, *_CELL)
    ]
    sweep_window = Window.partitionBy(*edge_cols).orderBy("x")
    return (
        points_df.alias("point")
        .join(broadcast_if_small(endpoints_df).alias("side"), same_cell)
        .select("side.*", "x", "y")
        .groupBy(*edge_cols, "x")
        .agg(
            F.expr("min(step_y * y) FILTER (WHERE is_far) AS far_y"),
            F.expr("max(step_y * y) FILTER (WHERE NOT is_far) AS near_y"),
        )
        .withColumn("far_y", F.min("far_y").over(sweep_window))
        .filter("far_y <= near_y")
        .select(*edge_cols)
        .distinct()
    )


def _merge_group_summaries(
    summaries_df: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    return summaries_df.groupBy(*by).agg(
        F.sum("records").alias("records"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
