"""Holdout error metrics for a model, always reported alongside a constant baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Estimates:
    """A model's predictions (``rows``) and a single row of holdout metrics (``errors``)."""

    model: str
    rows: DataFrame
    errors: DataFrame


def holdout_errors(
    holdout_df: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute and mean squared error of the predictions and of a baseline."""
    model_error = F.col(prediction_col) - F.col(label_col)
    baseline_error = baseline - F.col(label_col)
    return holdout_df.select(
        model_error.alias("model"), baseline_error.alias("baseline")
    ).selectExpr(
        "count(*) AS holdout_rows",
        "avg(abs(model)) AS mean_absolute_error",
        "avg(abs(baseline)) AS baseline_absolute_error",
        "avg(model * model) AS mean_squared_error",
        "avg(baseline * baseline) AS baseline_squared_error",
    )
