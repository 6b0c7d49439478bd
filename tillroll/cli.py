"""Command-line interface: ``python -m tillroll <job> ...`` or ``spark-submit tillroll/__main__.py <job> ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import JobError
from tillroll.incremental.customers import CustomerLabelStore
from tillroll.incremental.ledger import Ledger
from tillroll.incremental.months import MonthlyMartStore
from tillroll.operators.cleaning import clean_history, tally_history
from tillroll.operators.customers import RFM, features, rfm
from tillroll.operators.distributions import rfm_statistics
from tillroll.operators.losses import cleaning_report
from tillroll.operators.orders import order_totals
from tillroll.operators.segments import assign_segments
from tillroll.operators.timeline import sizes_over_time
from tillroll.plans import campaigns, ingest
from tillroll.plans.dashboard import chart_series, refresh_dashboard
from tillroll.plans.history import History
from tillroll.plans.rebuild import MartRebuild
from tillroll.plans.reconciliation import reconcile
from tillroll.plans.report import render_table
from tillroll.plans.sales import Sales
from tillroll.plans.segmentation import register_views, run_segmentation
from tillroll.plans.star import publish_star_schema
from tillroll.queries.catalogue import QUERIES
from tillroll.session import create_session_builder
from tillroll.settings import Settings
from tillroll.sources.export import (
    EXPORT_ENCODING,
    preview_export,
    read_physical_lines,
    stream_export,
)
from tillroll.sources.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize, release_scratch
from tillroll.sources.tables import read_feed, read_history, stream_feed, write_table
from tillroll.streaming import centres, customers, feed

FEED_JOBS = {
    "clean-lines": feed.CleanLines,
    "daily-revenue": feed.DailyRevenue,
    "corrected-daily-revenue": feed.CorrectedDailyRevenue,
    "monthly-revenue": feed.MonthlyRevenue,
    "country-revenue": feed.CountryRevenue,
    "top-products": feed.WeeklyTopProducts,
    "feed-quality": feed.FeedQuality,
}
HISTORY_JOBS = {
    "customer-segments": customers.CustomerSegments,
    "winback-alerts": customers.WinbackAlerts,
    "online-clusters": centres.OnlineClusters,
}


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


ARGUMENTS = {
    "export": {"help": "folder of CSV export files"},
    "history": {"help": "Parquet table of raw invoice lines"},
    "feed": {"help": "Parquet table or landing folder of feed messages"},
    "marts": {"help": "folder that holds the marts"},
    "model": {"help": "folder of the saved cluster model"},
    "centres": {"help": "Parquet table of centres in plain units"},
    "output": {"help": "folder to write to"},
    "store": {
        "help": "folder of the job's stored tables; give the same one to continue"
    },
    "data": {"help": "folder of the shop's Parquet tables"},
    "run_id": {
        "help": "name of this rebuild; give the same one to continue after a stop"
    },
    "statement": {"help": "Spark SQL over the views customers and transactions"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "feed_job": {"choices": FEED_JOBS},
    "history_job": {"choices": HISTORY_JOBS},
    "--settings": {
        "type": _load_settings,
        "default": Settings(),
        "help": "TOML file of changed settings",
    },
    "--clean": {
        "help": "output folder of the clean job; its lines are used while they match the history"
    },
    "--rows": {"type": int, "default": 5},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "count recency from this day, and leave out later sales",
    },
    "--month": {
        "action": "append",
        "help": "replace only this month, as yyyy-MM; may be given several times",
    },
    "--encoding": {"help": "character set of the files"},
    "--period": {
        "choices": ("week", "month", "quarter"),
        "default": "month",
        "help": "arrivals per batch",
    },
    "--every": {
        "help": "keep running, with a micro-batch at this interval, such as '5 minutes'"
    },
    "--feed": {"help": "also count the lines of this feed table"},
    "--output": {"help": "write the whole result to a Parquet table in this folder"},
}

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | str]
JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def job(name: str, *arg_names: str) -> Callable[[Job], Job]:
    """Register a subcommand whose return value is printed. ``arg_names`` are keys of ARGUMENTS."""

    def register(handler: Job) -> Job:
        JOBS[name] = handler, arg_names
        return handler

    return register


def _history(spark: SparkSession, options: argparse.Namespace) -> History:
    return History(spark, options.history, options.clean, options.settings.cleaning)


@job("run", "export", "output", "--encoding", "--settings")
def run(spark, options):
    """Clean the CSV export, cluster and label the customers, and write the marts and the report."""
    encoding = options.encoding or EXPORT_ENCODING
    return run_segmentation(
        spark, options.export, options.output, options.settings, encoding
    ).report


@job("preview", "export", "--rows", "--encoding")
def preview(spark, options):
    """Show the first records of the CSV export, read as UTF-8 by default."""
    return preview_export(
        spark, options.export, options.rows, options.encoding or "UTF-8"
    )


@job("audit", "export", "output")
def audit(spark, options):
    """Write an audit of each CSV file, quarantine malformed records, and show the worst files first."""
    file_audit = ingest.audit_export(
        read_physical_lines(spark, options.export), options.output
    )
    return file_audit.orderBy(
        "header_ok", -(file_audit.short_records + file_audit.long_records), "file_id"
    )


@job("load", "export", "output", "--encoding")
def load(spark, options):
    """Load the CSV export into a Parquet table that other jobs use as their history input."""
    raw_lines = ingest.load_export(
        spark, options.export, options.output, options.encoding or EXPORT_ENCODING
    )
    return raw_lines.groupBy("source_file").count().orderBy("source_file")


@job("clean", "history", "output", "--settings")
def clean(spark, options):
    """Write the clean and rejected lines, and report row counts by cleaning outcome."""
    history = History(spark, options.history, options.output, options.settings.cleaning)
    ingest.quarantine_rejects(history.raw(), options.output, history.rules)
    history.store_clean_lines()
    return cleaning_report(tally_history(history.raw(), history.rules))


@job("rfm", "history", "output", "--as-of", "--clean", "--settings")
def write_rfm(spark, options):
    """Write each customer's recency, frequency and monetary value, and show summary statistics."""
    customer_rfm = rfm(
        order_totals(_history(spark, options).lines()), options.as_of
    ).select("CustomerID", *RFM)
    return rfm_statistics(write_table(customer_rfm, f"{options.output}/rfm"))


@job("rebuild", "history", "marts", "run_id", "--settings")
def rebuild(spark, options):
    """Rebuild the marts from the history, or resume an interrupted rebuild."""
    mart_rebuild = MartRebuild(spark, options.marts, options.run_id, options.settings)
    mart_rebuild.attempt(read_history(spark, options.history))
    return mart_rebuild.totals()


@job("reconcile", "history", "marts", "--clean", "--settings")
def reconcile_marts(spark, options):
    """Reconcile the marts against each other and against the history."""
    return reconcile(_history(spark, options).lines(), options.marts)


@job("dashboard", "marts")
def dashboard(spark, options):
    """Write the data for all dashboard panels, and show the headline metrics."""
    return refresh_dashboard(spark, options.marts, drill_down=True)["headline"]


@job("charts", "marts")
def charts(spark, options):
    """Write the data points for the country, month, segment and product charts."""
    points = write_table(
        chart_series(spark, options.marts), f"{options.marts}/chart_series"
    )
    return points.orderBy("chart", "point_no")


@job("sql", "history", "statement", "--output", "--clean", "--settings")
def sql(spark, options):
    """Run a SQL statement against the labelled customers and clean transactions."""
    register_views(Sales(_history(spark, options).stored_lines(), options.settings))
    result = spark.sql(options.statement)
    return write_table(result, f"{options.output}/result") if options.output else result


@job("winback", "history", "output", "--clean", "--settings")
def winback(spark, options):
    """Export high-value lapsed customers as CSV for a win-back campaign."""
    lines = _history(spark, options).stored_lines("Description")
    return f"Exported {campaigns.export_winback_list(lines, options.output, options.settings.lapsed).count()} customers"


@job("audiences", "history", "output", "--clean", "--settings")
def audiences(spark, options):
    """Export each campaign's audience as CSV, and store the control group."""
    customer_segments = assign_segments(
        rfm(order_totals(_history(spark, options).lines())), options.settings.segments
    )
    members = campaigns.export_audiences(
        customer_segments, options.output, options.settings.lapsed
    )
    return (
        members.groupBy("campaign", "is_control")
        .count()
        .orderBy("campaign", "is_control")
    )


@job("star", "history", "output", "--clean", "--settings")
def star(spark, options):
    """Publish the clean sales as a fact table with four dimensions, and check referential integrity."""
    members = publish_star_schema(
        _history(spark, options).stored_lines(),
        options.output,
        options.settings.segments,
    )
    return members.groupBy("dimension").count().orderBy("dimension")


@job("backfill", "history", "output", "--month", "--clean", "--settings")
def backfill(spark, options):
    """Backfill month-end snapshots of each customer's segment label."""
    orders = materialize(order_totals(_history(spark, options).lines()), "orders")
    snapshots = campaigns.backfill_snapshots(
        orders, options.output, options.settings.segments, options.month
    )
    return sizes_over_time(snapshots).orderBy("month", "segment")


@job("fit", "history", "model", "--clean", "--settings")
def fit(spark, options):
    """Fit the scaler and clustering model on the history, and save them."""
    campaigns.fit_and_save(
        features(_history(spark, options).lines()),
        options.model,
        options.settings.clusters,
    )
    return f"Saved the model in {options.model}"


@job("score", "history", "model", "output", "--feed", "--settings")
def score(spark, options):
    """Assign customers to clusters using a saved model."""
    raw_lines = read_history(spark, options.history)
    if options.feed:
        raw_lines = raw_lines.unionByName(
            read_feed(spark, options.feed).select(*LINE_COLUMNS)
        )
    customer_features = features(clean_history(raw_lines, options.settings.cleaning))
    assignments = campaigns.score_with_saved_model(
        customer_features, options.model, options.output
    )
    return assignments.groupBy("cluster", "is_new").count().orderBy("cluster", "is_new")


@job("merge", "history", "feed", "store", "--period", "--settings")
def merge(spark, options):
    """Merge the feed into the stored clean table."""
    ledger = Ledger(spark, options.store, options.settings.cleaning)
    ledger.start_from(read_history(spark, options.history))
    return f"Added {len(ledger.merge(read_feed(spark, options.feed), options.period))} batches"


@job("update-labels", "history", "feed", "store", "--period", "--settings")
def update_labels(spark, options):
    """Incrementally update the stored customer labels from the feed."""
    label_store = CustomerLabelStore(spark, options.store, options.settings)
    label_store.start_from(read_history(spark, options.history))
    label_store.totals.ledger.merge(read_feed(spark, options.feed), options.period)
    return label_store.catch_up().groupBy("change_kind").count().orderBy("change_kind")


@job("update-months", "history", "feed", "store", "--period", "--settings")
def update_months(spark, options):
    """Update the stored monthly mart from the feed, rewriting only the affected months."""
    mart_store = MonthlyMartStore(spark, options.store, options.settings.cleaning)
    mart_store.start_from(read_history(spark, options.history))
    mart_store.ledger.merge(read_feed(spark, options.feed), options.period)
    mart_store.catch_up()
    return mart_store.read().orderBy("month")


@job("watch-export", "export", "store", "--encoding", "--every", "--settings")
def watch_export(spark, options):
    """Update the country mart as new CSV files arrive."""
    stream_job = feed.CountryRevenue(spark, options.store, options.settings)
    records = stream_export(spark, options.export, options.encoding or EXPORT_ENCODING)
    return stream_job.run(records, options.every).result()


@job("stream", "feed_job", "feed", "store", "--every", "--settings")
def stream(spark, options):
    """Run a streaming job that reads only the feed."""
    stream_job = FEED_JOBS[options.feed_job](spark, options.store, options.settings)
    return stream_job.run(stream_feed(spark, options.feed), options.every).result()


def _run_history_job(
    spark: SparkSession,
    stream_job: customers.BootstrappedStreamJob,
    options: argparse.Namespace,
) -> DataFrame:
    stream_job.start_from(read_history(spark, options.history))
    return stream_job.run(stream_feed(spark, options.feed), options.every).result()


@job("follow", "history_job", "history", "feed", "store", "--every", "--settings")
def follow(spark, options):
    """Bootstrap a streaming job from the history, then run it on the feed."""
    stream_job = HISTORY_JOBS[options.history_job](
        spark, options.store, options.settings
    )
    return _run_history_job(spark, stream_job, options)


@job("follow-centres", "centres", "history", "feed", "store", "--every", "--settings")
def follow_centres(spark, options):
    """Run a streaming job that assigns each customer in the feed to the nearest fixed centroid."""
    stream_job = centres.CentreScoring(
        spark, options.store, spark.read.parquet(options.centres), options.settings
    )
    return _run_history_job(spark, stream_job, options)


@job("query", "name", "data", "--output")
def query(spark, options):
    """Run a ready-made query, under the settings.toml of the data folder if it has one."""
    result = QUERIES[options.name](spark, options.data)
    return (
        write_table(result, f"{options.output}/{options.name}")
        if options.output
        else result
    )


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Customer segmentation and revenue marts."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, (handler, arg_names) in JOBS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Scratch tables are removed even if the job fails."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    try:
        result = options.job(spark, options)
        print(result if isinstance(result, str) else render_table(result))
    except JobError as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
    return 0
