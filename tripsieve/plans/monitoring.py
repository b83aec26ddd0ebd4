"""Active alerts for a namespace: failed runs, volume drops and files with high rejection rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripsieve.operators.alerts import rejection_rate_alert, volume_drop
from tripsieve.operators.conform import union_batches
from tripsieve.operators.lineage import failed_runs
from tripsieve.plans.dataset import BRONZE, INVENTORY, Dataset
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run

ALERTS = "alerts"


def open_alerts(warehouse: Warehouse, dataset: Dataset, period: Period) -> DataFrame:
    """Return active alerts with ``kind``, ``subject``, ``observed`` and ``out_of`` columns.

    Depending on the kind, ``observed`` and ``out_of`` count a run's failed and total files, a
    day's rows and the previous day's rows, or a file's rejected and total rows.
    """
    bronze = warehouse.read(BRONZE)
    runs = failed_runs(warehouse.read(INVENTORY))
    days = volume_drop(bronze, dataset.event_time, period).filter("alert")
    files = rejection_rate_alert(bronze, dataset.rules, "source_file").filter("alert")
    alert_dfs = (
        runs.selectExpr(
            "'failed_run'", "ingestion_run_id", "failed_files", "logged_files"
        ),
        days.selectExpr("'volume_drop'", "string(day)", "records", "previous_records"),
        files.selectExpr(
            "'rejection_rate'", "source_file", "rejected_records", "total_records"
        ),
    )
    return union_batches(
        df.toDF("kind", "subject", "observed", "out_of") for df in alert_dfs
    )


def publish_alerts(
    warehouse: Warehouse, dataset: Dataset, period: Period, run: Run
) -> None:
    """Overwrite the alerts table, keeping ``raised_by`` as the run that first raised each alert.

    On-call notifications can then be limited to alerts raised by the latest run.
    """
    alerts = open_alerts(warehouse, dataset, period)
    if warehouse.exists(ALERTS):
        existing_alerts = warehouse.read(ALERTS).select("kind", "subject", "raised_by")
        alerts = alerts.join(existing_alerts, ["kind", "subject"], "left")
    else:
        alerts = alerts.selectExpr("*", "string(NULL) AS raised_by")
    warehouse.replace(ALERTS, alerts.fillna({"raised_by": run.id}), run=run)
