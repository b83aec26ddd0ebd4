"""CLI subcommand handlers. Each returns an exit code, or None on success."""

from __future__ import annotations

import logging
from argparse import Namespace
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.operators.lineage import (
    checksum_changes,
    flag_stale_loads,
    trace_lineage,
)
from tripsieve.plans import audit, corrections, inspection
from tripsieve.plans.bronze import IncompleteIngestion, build_bronze
from tripsieve.plans.dataset import INVENTORY, Dataset
from tripsieve.plans.expectations import (
    build_silver_from_rule_table,
    check_expectations,
)
from tripsieve.plans.gold import build_gold
from tripsieve.plans.monitoring import ALERTS, publish_alerts
from tripsieve.plans.promotion import PROMOTED, promote_feeds
from tripsieve.plans.refresh import refresh_from_bronze, resume_refresh
from tripsieve.plans.silver import build_silver, publish_metrics
from tripsieve.queries import available_queries
from tripsieve.sources.inputs import (
    DECLARED_SCHEMAS,
    scan_parquet,
    stream_reader,
    create_typed_df,
)
from tripsieve.sources.landing import FolderLanding, Landing, TableLanding
from tripsieve.sources.manifest import source_manifest
from tripsieve.sources.warehouse import Warehouse
from tripsieve.spec import Period, Run
from tripsieve.streaming.arrivals import Arrivals
from tripsieve.streaming.jobs import refresh_continuously
from tripsieve.streaming.sinks import StreamManager
from tripsieve.trips import FINITE_RULES, trip_dataset

log = logging.getLogger(__name__)

EXIT_INCOMPLETE = 3
EXIT_UNBALANCED = 4
EXIT_NEW_ALERTS = 5
EXIT_UNMET = 6
EXIT_HELD_BACK = 7
_SHOWN_ROWS, _SHOWN_CHARS = 100, 200


@dataclass
class Invocation:
    """The Spark session, CLI options and lazily created job inputs for one command."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def run(self) -> Run:
        """The pipeline run for this invocation."""
        return Run.start(self.options.run_id)

    @cached_property
    def period(self) -> Period:
        """The month range for expected feed files and valid pickup times."""
        return Period(self.options.start, self.options.end)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse for the target namespace."""
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            log.warning(
                "the session has no metastore: table names will not outlive this command"
            )
        return Warehouse.open(self.spark, self.options.namespace, self.options.location)

    @cached_property
    def dataset(self) -> Dataset:
        """The trip dataset with the configured column mappings and validation rules."""
        trips = trip_dataset(self.period, self.options.hourly_month).waiving(
            self.options.waive
        )
        return replace(
            trips,
            contract=trips.contract.sourced_from(dict(self.options.column)),
            rules=trips.rules + (FINITE_RULES if self.options.finite else ()),
        )

    def manifest(self) -> DataFrame:
        """Build the manifest of files currently expected from the feeds."""
        schema = DECLARED_SCHEMAS["landing_feeds"]
        if self.options.feed_table:
            feeds = scan_parquet(self.spark, [self.options.feed_table], schema)
        else:
            feeds = create_typed_df(self.spark, dict(self.options.feed).items(), schema)
        return source_manifest(feeds, self.period)

    @cached_property
    def landing(self) -> Landing:
        """The landing zone, backed by a directory or a table."""
        if self.options.landing:
            return FolderLanding.expecting(self.manifest(), self.options.landing)
        return TableLanding(scan_parquet(self.spark, [self.options.landing_table]))

    @cached_property
    def arrivals(self) -> Arrivals:
        """A stream of existing and new files in the landing zone."""
        if self.options.landing:
            return Arrivals.in_folder(self.spark, self.options.landing)
        reader = stream_reader(self.spark).schema(DECLARED_SCHEMAS["landed_files"])
        return Arrivals.in_table(reader.parquet(self.options.landing_table))

    @cached_property
    def republished(self) -> DataFrame:
        """The rows of fully republished source files, with their lineage metadata."""
        schema = DECLARED_SCHEMAS["republished_trips"]
        return scan_parquet(self.spark, [self.options.republished], schema)

    @cached_property
    def rule_table(self) -> DataFrame:
        """The table of data quality rules."""
        schema = DECLARED_SCHEMAS["quality_rules"]
        return scan_parquet(self.spark, [self.options.rule_table], schema)


def refresh(ctx: Invocation) -> int | None:
    """Ingest, validate and publish."""
    exit_code = ingest(ctx)
    if not (exit_code and ctx.options.require_all):
        refresh_from_bronze(ctx.warehouse, ctx.dataset, ctx.run)
        show(ctx)
    return exit_code


def ingest(ctx: Invocation) -> int | None:
    """Record the file inventory and load complete feeds into Bronze."""
    try:
        report = build_bronze(
            ctx.warehouse,
            ctx.dataset,
            ctx.landing,
            ctx.manifest(),
            ctx.run,
            require_all=ctx.options.require_all,
            changed_only=ctx.options.changed_only,
        )
    except IncompleteIngestion as exc:
        report = exc.report
    return _report_failures(
        report.gate.filter("NOT passed").orderBy("feed"), EXIT_INCOMPLETE
    )


def silver(ctx: Invocation) -> None:
    """Publish Silver, Rejected and the rule metrics."""
    kwargs = {
        "run": ctx.run,
        "bronze": ctx.options.bronze,
        "history": ctx.options.history,
    }
    if ctx.options.rule_table:
        rules = ctx.rule_table
        target = ctx.options.rule_target
        build_silver_from_rule_table(
            ctx.warehouse, ctx.dataset, rules, target, **kwargs
        )
    else:
        build_silver(ctx.warehouse, ctx.dataset, **kwargs)


def gold(ctx: Invocation) -> None:
    """Publish the Gold tables."""
    build_gold(ctx.warehouse, ctx.dataset, ctx.run)


def resume(ctx: Invocation) -> None:
    """Resume an interrupted refresh, defaulting to the latest one."""
    log.info(
        "finished: %s", resume_refresh(ctx.warehouse, ctx.dataset, ctx.options.run_id)
    )


def republish(ctx: Invocation) -> None:
    """Merge republished files and propagate the corrections to every table."""
    months = corrections.apply_republished(
        ctx.warehouse, ctx.dataset, ctx.republished, ctx.run
    )
    log.info("corrected: %s", months)


def backfill(ctx: Invocation) -> None:
    """Rebuild one month of Silver from the latest files, leaving all other data unchanged."""
    start = ctx.options.month.start
    corrections.backfill_month(
        ctx.warehouse, ctx.dataset, ctx.republished, start.year, start.month, ctx.run
    )


def replay(ctx: Invocation) -> None:
    """Move quarantined trips that now pass validation to Silver, then update metrics and Gold."""
    log.info("if this stops, repeat it with --run-id %s", ctx.run.id)
    corrections.replay_quarantine(ctx.warehouse, ctx.dataset, ctx.run)
    publish_metrics(ctx.warehouse, ctx.dataset, ctx.run)
    gold(ctx)


def stream(ctx: Invocation) -> None:
    """Refresh every layer continuously as files arrive."""
    with StreamManager(ctx.warehouse, ctx.options.interval) as streams:
        refresh_continuously(streams, ctx.dataset, ctx.arrivals, ctx.manifest, ctx.run)
    show(ctx)


def check(ctx: Invocation) -> int | None:
    """Reconcile the layers and fail if any trip is missing or duplicated."""
    months = audit.reconcile_layers(ctx.warehouse, ctx.dataset)
    return _report_failures(
        months.filter("NOT balanced").orderBy("reference_month"), EXIT_UNBALANCED
    )


def expect(ctx: Invocation) -> int | None:
    """Validate the namespace's tables against the stored rules and fail unless all pass."""
    tables = {
        name: ctx.warehouse.read(name) for name in audit.published_tables(ctx.warehouse)
    }
    outcomes = check_expectations(ctx.warehouse, ctx.rule_table, tables, ctx.run)
    return _report_failures(
        outcomes.filter("outcome != 'PASSED'").orderBy("rule_id"), EXIT_UNMET
    )


def alerts(ctx: Invocation) -> int | None:
    """Update the open alerts and fail if this run raised any."""
    publish_alerts(ctx.warehouse, ctx.dataset, ctx.period, ctx.run)
    new_alerts = ctx.warehouse.read(ALERTS).filter(F.col("raised_by") == ctx.run.id)
    return _report_failures(new_alerts.orderBy("kind", "subject"), EXIT_NEW_ALERTS)


def promote(ctx: Invocation) -> int | None:
    """Promote staging feeds that pass the quality checks and fail if any is not promoted."""
    thresholds = {
        name: getattr(ctx.options, name) for name in ("least_volume", "most_rejected")
    }
    staging = Warehouse.existing(ctx.spark, ctx.options.staging)
    decisions = promote_feeds(
        staging, ctx.warehouse, ctx.dataset, ctx.run, **thresholds
    )
    blocked_feeds = decisions.filter(F.col("decision") != PROMOTED)
    return _report_failures(blocked_feeds.orderBy("feed"), EXIT_HELD_BACK)


def show(ctx: Invocation) -> None:
    """Print table sizes, the latest run's files, ten rows per layer, rule metrics and Gold."""
    report = inspection.inspect_namespace(
        ctx.spark, ctx.warehouse.namespace, ctx.dataset
    )
    files = report.latest_inventory
    sections = {
        "tables": report.sizes,
        "files of the latest run, failed first": files
        and files.orderBy("status", "file_name"),
        **{f"some rows of {layer}": df for layer, df in report.previews.items()},
        "rule metrics": report.rule_metrics,
        **report.gold,
    }
    for title, df in sections.items():
        if df is not None:
            print(f"{title} ({df.count()} rows)")
            df.show(_SHOWN_ROWS, truncate=_SHOWN_CHARS)


def lineage(ctx: Invocation) -> None:
    """Trace Gold months, table rows or table loads to source files, or list changed files."""
    warehouse, options = ctx.warehouse, ctx.options
    queries = {
        "months": lambda: inspection.gold_provenance(
            ctx.spark, warehouse.namespace, ctx.dataset
        ),
        "rows": lambda: trace_lineage(
            warehouse.read(options.table), warehouse.read(INVENTORY)
        ),
        "loads": lambda: flag_stale_loads(
            warehouse.read(options.table), warehouse.read(INVENTORY)
        ),
        "changes": lambda: checksum_changes(warehouse.read(INVENTORY)),
    }
    _write_or_show(queries[options.of](), options)


def superseded(ctx: Invocation) -> None:
    """List files from earlier table versions that can be expired, without deleting them."""
    _write_or_show(audit.find_unreferenced_files(ctx.warehouse), ctx.options)


def query(ctx: Invocation) -> None:
    """Run a predefined query on a directory of input tables."""
    query_fn = available_queries()[ctx.options.name]
    _write_or_show(query_fn(ctx.spark, ctx.options.data_dir), ctx.options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _report_failures(failures: DataFrame, exit_code: int) -> int | None:
    """Print the first failures, one per line, and return ``exit_code`` if there are any."""
    rows = failures.take(_SHOWN_ROWS)
    for row in rows:
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    if len(rows) == _SHOWN_ROWS:
        print(f"these are {_SHOWN_ROWS} of {failures.count()} findings")
    return exit_code if rows else None
