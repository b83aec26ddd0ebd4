"""Models trained on January to April and tested on May. Each records model and baseline error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsieve.models.estimates import expected_amounts, impute_passengers
from tripsieve.models.evaluation import Estimates
from tripsieve.models.forecast import forecast_hourly_volume, volume_shortfalls
from tripsieve.plans.evaluations import record_evaluation
from tripsieve.queries.common import approved_trips, bronze_trips
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run
from tripsieve.trips import EXPECTED_PERIOD, REPORTED_MONTH, TRIP_COLUMNS, TRIPS

TRAINING_PERIOD = Period(EXPECTED_PERIOD.start, REPORTED_MONTH.start)


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the passenger count for trips rejected only because it is missing."""
    trips = bronze_trips(spark, data_dir).select(*TRIP_COLUMNS)
    return _get_report_rows(impute_passengers(trips, TRIPS.rules, TRAINING_PERIOD.end))


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of trip amounts and flag May trips charged over three times the prediction."""
    trips = approved_trips(spark, data_dir).select(*TRIP_COLUMNS)
    return _get_report_rows(expected_amounts(trips, TRAINING_PERIOD.end))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly trip counts for May as a baseline for volume alerts."""
    trips = approved_trips(spark, data_dir)
    return _get_report_rows(
        forecast_hourly_volume(trips, TRAINING_PERIOD, REPORTED_MONTH)
    )


def hourly_volume_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in May with hourly volume far below forecast, e.g. due to lost uploads."""
    return volume_shortfalls(hourly_volume_forecast(spark, data_dir))


def _get_report_rows(estimates: Estimates) -> DataFrame:
    record_evaluation(
        Warehouse.fresh(estimates.rows.sparkSession), estimates, Run.start()
    )
    return estimates.rows
