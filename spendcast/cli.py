"""The command line. Each command runs one job and logs the figures that the job reports."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendcast.errors import SpendcastError
from spendcast.functions.dates import month_starts, shift_months
from spendcast.operators.cleaning import clean_lines, cleaning_summary
from spendcast.operators.features import rfm_snapshot
from spendcast.plans import (
    batch_run,
    csv_stages,
    feature_files,
    forecasting,
    incremental,
    ingest,
    publishing,
    training,
)
from spendcast.plans.republishing import PublishedPredictions
from spendcast.queries import all_queries
from spendcast.runtime import log, log_summary, scratch_folder, session_builder
from spendcast.schemas import INPUT_SCHEMAS, RAW_LINES_SCHEMA
from spendcast.sources import exports
from spendcast.sources.databases import DatabaseTable
from spendcast.sources.folders import Folder
from spendcast.sources.serving import CatalogTable, ServingTable
from spendcast.sources.tables import read_parquet, write_parquet, stream_parquet
from spendcast.sources.workbooks import (
    YEARLY_SHEETS,
    decode_workbooks,
    read_workbook_files,
    unusable_workbooks,
    workbook_lines,
)
from spendcast.streaming.features import LiveFeatures
from spendcast.streaming.lapses import LapseAlerts
from spendcast.streaming.revenue import DailyRevenue
from spendcast.streaming.sinks import await_all, stream_into

LABEL_MONTHS = 6


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if the job refuses its input or cannot find it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    # Without a metastore, a published table would vanish with the process.
    builder = session_builder(f"spendcast {args.command}").enableHiveSupport()
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        args.job(spark, args)
    except SpendcastError as refusal:
        log.error("%s", refusal)
        return 1
    except AnalysisException as failure:
        if failure.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        log.error("Not found: %s", ", ".join(failure.getMessageParameters().values()))
        return 1
    return 0


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Clean, build features, train, segment and publish; run it again on the same folder to resume."""
    run = batch_run.Run(spark, args.folder, args.cutoff, _get_label_end(args))
    batch_run.run_batch(
        _load_raw_lines(spark, args, run), run, _get_serving_table(spark, args)
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Store the clean lines, by month or as CSV, and the dropped lines by reason."""
    raw = _load_raw_lines(spark, args)
    if args.csv:
        csv_stages.run_clean_stage(raw, args.folder)
    else:
        ingest.store_clean_lines(raw, f"{args.folder}/clean_lines")
    ingest.quarantine_rejected_lines(raw, f"{args.folder}/rejected_lines")
    log_summary("Cleaning", cleaning_summary(raw))


def _features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature file: every customer known at the cutoff, labelled with the next six months' spend."""
    lines = clean_lines(_load_raw_lines(spark, args))
    feature_files.write_feature_file(
        lines, f"{args.folder}/features", args.cutoff, _get_label_end(args)
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train on the feature file and write the prediction file."""
    result = csv_stages.run_model_stage(spark, args.folder)
    if args.save_model:
        result.fit.model.save(args.save_model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the customers known at a date with a saved model."""
    snapshot = rfm_snapshot(_load_purchases_before(spark, args, args.as_of), args.as_of)
    training.score_snapshot(snapshot, args.model, f"{args.folder}/scores")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Validate the prediction file and replace the serving table with it."""
    csv_stages.run_load_stage(spark, args.folder, _get_serving_table(spark, args))


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store the data of the dashboard's three sheets from the serving table."""
    sheets = publishing.refresh_dashboard(
        spark, _get_serving_table(spark, args), f"{args.folder}/dashboard"
    )
    log_summary(
        "Actual against predicted",
        sheets.actual_vs_predicted.orderBy("business_segment", "measure"),
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast every known customer's spend from a date, and name the customers to target."""
    job = forecasting.forecast_page if args.segments else forecasting.run_forecast
    given = {
        name: value
        for name in ("as_of", "horizon_months", "top")
        if (value := getattr(args, name)) is not None
    }
    result = job(clean_lines(_load_raw_lines(spark, args)), **given)
    if args.output:
        result.customers.write.parquet(args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Store labelled features for every month start in a range, replacing only those months."""
    lines = _load_purchases_before(spark, args, shift_months(args.last, LABEL_MONTHS))
    cutoffs = month_starts(args.first, args.last)
    store = feature_files.backfill_features(
        lines, f"{args.folder}/features_by_cutoff", cutoffs, LABEL_MONTHS
    )
    log_summary("Stored snapshot", store.groupBy("cutoff").count().orderBy("cutoff"))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the late deliveries not yet applied into stored features; the ledger is read on the first run only."""
    store = incremental.FeatureStore(
        spark, f"{args.folder}/merged_features", args.cutoff, _get_label_end(args)
    )
    if incremental.LEDGER_BATCH not in store.applied:
        store.apply(incremental.LEDGER_BATCH, _load_raw_lines(spark, args))
    for name, lines in incremental.iter_delivery_batches(
        read_parquet(spark, args.late, INPUT_SCHEMAS["late_lines"])
    ):
        store.apply(name, lines)
    log_summary(
        "Since the ledger",
        store.changes_since(incremental.LEDGER_BATCH).groupBy("change_kind").count(),
    )


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Carry late deliveries through to the serving table; the ledger is read and learned from on the first run only."""
    published = PublishedPredictions(
        spark,
        args.folder,
        args.cutoff,
        _get_label_end(args),
        _get_serving_table(spark, args),
    )
    if not published.is_started:
        published.start(_load_raw_lines(spark, args))
    published.take_in(read_parquet(spark, args.late, INPUT_SCHEMAS["late_lines"]))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep daily revenue, customer features and lapse alerts current from Parquet files of raw lines."""
    raw = stream_parquet(spark, args.lines, RAW_LINES_SCHEMA)
    revenue = DailyRevenue(spark, f"{args.folder}/daily_revenue")
    features = LiveFeatures(spark, f"{args.folder}/current_features")
    alerts = LapseAlerts(spark, f"{args.folder}/lapses", args.as_of)
    alerts.recheck()
    await_all(
        [
            revenue.follow(raw, args.every),
            features.follow(raw, args.every),
            stream_into(alerts, raw, args.every),
        ]
    )
    customers = features.features(as_of=args.as_of)
    absent = alerts.lapses().where("returned_ts IS NULL")
    log.info(
        "As of %s: customers=%d, lapsed=%d",
        args.as_of,
        customers.count(),
        absent.count(),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _load_raw_lines(
    spark: SparkSession, args: Namespace, run: batch_run.Run | None = None
) -> DataFrame:
    """The input lines. Workbooks and CSV files are decoded once, and kept with whatever of them was set aside."""

    def keep(decode: Callable[[], DataFrame]) -> DataFrame:
        if run:
            return run.output("decode", decode)
        return write_parquet(
            decode(),
            (
                f"{args.folder}/decoded"
                if "folder" in args
                else scratch_folder(spark, "input")
            ),
        )

    if args.format == "xlsx":
        decoded = keep(
            lambda: decode_workbooks(
                read_workbook_files(spark, args.lines), args.sheets
            )
        )
        log_summary(
            "Workbooks set aside", unusable_workbooks(decoded).groupBy("reason").count()
        )
        return workbook_lines(decoded)
    if (
        args.format == "csv"
        and not (run and "decode" in run.finished_in)
        and ingest.is_clean_csv(spark, args.lines)
    ):
        return ingest.read_clean_csv(spark, args.lines).select(*RAW_LINES_SCHEMA.names)
    if args.format == "csv":
        parsed = keep(
            lambda: exports.read_export_files(
                spark, args.lines, free_text=not args.one_line_records
            )
        )
        exports.require_no_unclosed_quotes(parsed)
        log_summary(
            "Records set aside",
            exports.filter_malformed(parsed).groupBy("status").count(),
        )
        return exports.filter_well_formed(parsed)
    return read_parquet(spark, args.lines, RAW_LINES_SCHEMA)


def _load_purchases_before(
    spark: SparkSession, args: Namespace, end: date
) -> DataFrame:
    """Clean lines for a job that needs none from ``end`` on. Of a table stored by month, later months are skipped."""
    if any(
        name.startswith("invoice_month=") for name in Folder(spark, args.lines).names()
    ):
        return ingest.read_clean_lines(spark, args.lines, (date.min, end))
    return clean_lines(_load_raw_lines(spark, args))


def _get_serving_table(spark: SparkSession, args: Namespace) -> ServingTable:
    return (
        DatabaseTable.from_settings(spark)
        if args.jdbc
        else CatalogTable(args.database, f"{args.folder}/serving")
    )


def _get_label_end(args: Namespace) -> date:
    return shift_months(args.cutoff, LABEL_MONTHS)


def _build_parser() -> ArgumentParser:
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    lines, folder, cutoff, target = (ArgumentParser(add_help=False) for _ in range(4))
    lines.add_argument("lines", help="file or folder of raw or clean invoice lines")
    lines.add_argument(
        "--format", choices=("parquet", "csv", "xlsx"), default="parquet"
    )
    lines.add_argument(
        "--sheets", nargs="+", default=YEARLY_SHEETS, help="the sheets that hold lines"
    )
    lines.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV field holds a line break, so files can be split",
    )
    folder.add_argument("folder", help="the job's working folder")
    cutoff.add_argument(
        "--cutoff", required=True, help="features end and the label starts here", **day
    )
    target.add_argument(
        "--database", default="spendcast", help="catalog database of the serving table"
    )
    target.add_argument(
        "--jdbc",
        action="store_true",
        help="serve from spark.spendcast.jdbc.url instead",
    )

    parser = ArgumentParser(
        prog="spendcast",
        description="Customer spend forecasts and segments on Apache Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(job)
        added = commands.add_parser(
            job.__name__.lstrip("_"), parents=shared, help=summary, description=summary
        )
        added.set_defaults(job=job)
        return added

    command(_batch, lines, folder, cutoff, target)
    command(_clean, lines, folder).add_argument(
        "--csv", action="store_true", help="store headed CSV, not Parquet"
    )
    command(_features, lines, folder, cutoff)
    command(_train, folder).add_argument(
        "--save-model", metavar="PATH", help="a new path for the fitted model"
    )
    command(_publish, folder, target)
    command(_dashboard, folder, target)

    score = command(_score, lines, folder)
    score.add_argument("--model", required=True, metavar="PATH")
    score.add_argument("--as-of", required=True, **day)

    forecast = command(_forecast, lines)
    defaults = "by default {}, or {} with --segments".format
    horizons = defaults(
        forecasting.DEFAULT_HORIZON_MONTHS, forecasting.PAGE_HORIZON_MONTHS
    )
    forecast.add_argument(
        "--as-of",
        help=defaults(forecasting.DEFAULT_AS_OF, forecasting.PAGE_AS_OF),
        **day,
    )
    forecast.add_argument(
        "--months", type=int, dest="horizon_months", metavar="MONTHS", help=horizons
    )
    forecast.add_argument(
        "--top", type=int, help=f"how many customers to name, {defaults(5, 10)}"
    )
    forecast.add_argument(
        "--segments",
        action="store_true",
        help="also segment the customers by percentile",
    )
    forecast.add_argument(
        "--output", metavar="PATH", help="a new path for every customer's forecast"
    )

    backfill = command(_backfill, lines, folder)
    backfill.add_argument("--first", required=True, **day)
    backfill.add_argument("--last", required=True, **day)

    for merging in (
        command(_merge, lines, folder, cutoff),
        command(_republish, lines, folder, cutoff, target),
    ):
        merging.add_argument("--late", required=True, metavar="PATH", help="late lines")

    follow = command(_follow)
    follow.add_argument("lines", help="the folder in which Parquet files arrive")
    follow.add_argument("folder", help="the job's working folder")
    follow.add_argument(
        "--as-of",
        default=date.today(),
        help="open lapses are measured up to this day",
        **day,
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query.add_argument(
        "--output",
        metavar="PATH",
        help="a new path for the result; without it, rows are shown",
    )
    return parser
