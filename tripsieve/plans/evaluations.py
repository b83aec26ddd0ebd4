"""Record each model's evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import Row
from pyspark.sql import functions as F

from tripsieve.models.evaluation import Estimates
from tripsieve.operators.conform import add_run_metadata
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Run

log = logging.getLogger(__name__)

MODEL_EVALUATIONS = "model_evaluations"


def record_evaluation(warehouse: Warehouse, estimates: Estimates, run: Run) -> Row:
    """Compute, log, store and return held-out error metrics for a model and its baseline."""
    metrics = estimates.errors.first()
    log.info("%s model, run %s: %s", estimates.model, run.id, metrics.asDict())
    metrics_df = create_typed_df(
        warehouse.spark, [metrics], estimates.errors.schema.toDDL()
    )
    evaluation_df = metrics_df.select(F.lit(estimates.model).alias("model"), "*")
    warehouse.append(MODEL_EVALUATIONS, add_run_metadata(evaluation_df, run, "model"))
    return metrics
