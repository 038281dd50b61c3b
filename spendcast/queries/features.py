"""Queries that build and profile customer features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.dates import month_starts
from spendcast.models.forecast import ForecastRequest, build_training_sets
from spendcast.operators import distributions, features, reports, sampling
from spendcast.operators.cleaning import clean_lines
from spendcast.operators.requests import MAX_HORIZON_MONTHS
from spendcast.operators.snapshots import Snapshot, feature_snapshots
from spendcast.plans.feature_files import backfill_features, write_feature_file
from spendcast.plans.forecasting import DEFAULT_AS_OF, PAGE_AS_OF, PAGE_HORIZON_MONTHS
from spendcast.plans.ingest import ingest_exports
from spendcast.queries.inputs import (
    CUTOFF,
    LABEL_END,
    load_features_at_cutoff,
    load_purchases,
    load_training_table,
)
from spendcast.runtime import materialize, scratch_folder
from spendcast.sources.adapters import purchases_from_events, purchases_from_orders
from spendcast.sources.exports import parse_records, filter_well_formed
from spendcast.sources.tables import read_table


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, monetary value and tenure for every customer known as of 2011-09-01."""
    return features.rfm_snapshot(load_purchases(spark, data_dir), DEFAULT_AS_OF)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features at the cutoff, labelled with spend over the following six months."""
    return load_training_table(spark, data_dir)


def build_feature_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web shop's CSV records, then write and return its customers' labelled features."""
    folder = scratch_folder(spark, "feature-file")
    records = ingest_exports(
        parse_records(read_table(spark, data_dir, "export_records")),
        f"{folder}/records",
    )
    return write_feature_file(
        clean_lines(filter_well_formed(records)),
        f"{folder}/features",
        CUTOFF,
        LABEL_END,
    ).features


def rfm_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled RFM features from normalised order tables."""
    tables = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    return features.labelled_features(
        purchases_from_orders(*tables), date(2001, 2, 1), date(2001, 8, 1)
    )


def rfm_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled RFM features from the purchase events in an activity log."""
    events = read_table(spark, data_dir, "events")
    return features.labelled_features(
        purchases_from_events(events), date(2024, 1, 21), date(2024, 1, 31)
    )


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature store for the cutoff and the first day of each of the previous twelve months."""
    cutoffs = month_starts(date(2010, 6, 1), CUTOFF)
    return backfill_features(
        load_purchases(spark, data_dir),
        scratch_folder(spark, "feature-backfill"),
        cutoffs,
    )


def forecast_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training sets for a forecast as of 2011-08-31, one per horizon up to a year."""
    return build_training_sets(
        load_purchases(spark, data_dir),
        date(2011, 8, 31),
        range(1, MAX_HORIZON_MONTHS + 1),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to an 80/20 train/test split."""
    return sampling.holdout_split(
        features.build_customer_labels(
            load_purchases(spark, data_dir), CUTOFF, LABEL_END
        )
    )


def top_spenders_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend before the cutoff, and whether each purchased again."""
    return reports.top_spenders(load_training_table(spark, data_dir))


def rfm_cell_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and target spend grouped by recency, frequency and monetary quintile."""
    return distributions.rfm_cells(load_training_table(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the four features at the cutoff."""
    return distributions.approx_feature_quantiles(
        load_features_at_cutoff(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and scoring snapshots of the six-month forecast."""
    request = ForecastRequest(PAGE_AS_OF, PAGE_HORIZON_MONTHS)
    training = Snapshot.at(request.train_cutoff)
    scoring = Snapshot.at(request.as_of)
    snapshots = materialize(
        feature_snapshots(load_purchases(spark, data_dir), [training, scoring])
    )
    return distributions.feature_drift(
        training.rows_of(snapshots), scoring.rows_of(snapshots)
    )
