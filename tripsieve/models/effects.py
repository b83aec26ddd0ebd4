"""An additive model of categorical effects, fitted from one aggregation of the training rows.

The prediction is the global mean plus, for each term, the effect of the row's level. Terms are
fitted sequentially to the residuals of earlier terms. Effects are shrunk towards zero for levels
with few rows, and are zero for levels not seen in training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.joins import broadcast_if_small
from tripsieve.runtime import checkpoint


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Each table in ``effects`` has one term's feature columns and ``_effect``."""

    features: Mapping[str, Column]
    mean: float
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``."""
        return self._add_up(df.withColumns(dict(self.features)), output_col).select(
            *df.columns, output_col
        )

    def _add_up(self, features_df: DataFrame, output_col: str) -> DataFrame:
        predictions = features_df.withColumn(output_col, F.lit(self.mean))
        for effects in self.effects:
            predictions = (
                predictions.join(effects, effects.columns[:-1], "left")
                .withColumn(output_col, F.col(output_col) + F.zeroifnull("_effect"))
                .drop("_effect")
            )
        return predictions


def fit_effects(
    train_df: DataFrame,
    target: Column,
    features: Mapping[str, Column],
    terms: Sequence[Sequence[str]],
    prior_rows: float,
) -> EffectsModel:
    """Fit ``terms``, each a combination of ``features``, to a finite ``target``.

    ``prior_rows`` controls shrinkage: a level with that many rows gets half its observed effect.
    """
    group_totals = checkpoint(
        train_df.groupBy(
            *(feature.alias(name) for name, feature in features.items())
        ).agg(F.count(target).alias("_rows"), F.sum(target).alias("_total"))
    )
    (mean,) = group_totals.selectExpr(
        "coalesce(try_divide(sum(_total), sum(_rows)), 0)"
    ).first()
    model = EffectsModel(features, mean)
    effect = F.expr(
        f"sum(_total - _rows * _fitted) / (sum(_rows) + {prior_rows}D) AS _effect"
    )
    for term in terms:
        effects = checkpoint(
            model._add_up(group_totals, "_fitted").groupBy(*term).agg(effect)
        )
        model = replace(model, effects=(*model.effects, broadcast_if_small(effects)))
    return model
