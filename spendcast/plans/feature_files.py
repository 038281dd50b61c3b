"""Jobs that write labelled customer features for one or more cutoff dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from spendcast.functions.lines import sold_before
from spendcast.operators.features import (
    labelled_features,
    retention_rate,
    window_summary,
)
from spendcast.operators.snapshots import Snapshot, feature_snapshots
from spendcast.runtime import log_summary
from spendcast.schemas import DAY, LABELLED_FEATURES_SCHEMA, make_schema
from spendcast.sources.csv_files import store_csv
from spendcast.sources.tables import read_parquet, write_parquet

FEATURES_BY_CUTOFF_SCHEMA = make_schema(
    make_schema(cutoff=DAY), LABELLED_FEATURES_SCHEMA
)


@dataclass(frozen=True)
class FeatureFile:
    """Stored features, the row count and time range of each source period, and the baseline retention rate."""

    features: DataFrame
    periods: list[Row]
    retention: Row


def write_feature_file(
    lines: DataFrame, path: str, cutoff: date, end: date
) -> FeatureFile:
    """Build labelled features from clean ``lines`` and write them as CSV with headers, overwriting ``path``."""
    periods = log_summary("Period", window_summary(lines, cutoff, end))
    features = store_csv(
        labelled_features(lines, cutoff, end), path, LABELLED_FEATURES_SCHEMA
    )
    (retention,) = log_summary("Baseline retention", retention_rate(features))
    return FeatureFile(features, periods, retention)


def backfill_features(
    lines: DataFrame, path: str, cutoffs: Sequence[date], label_months: int = 6
) -> DataFrame:
    """Compute a snapshot per cutoff in a single scan, write them to ``path``, and return the full table.

    The table is partitioned by ``cutoff``. Only the partitions for ``cutoffs`` are overwritten.
    """
    snapshots = feature_snapshots(
        lines, [Snapshot.at(cutoff, label_months=label_months) for cutoff in cutoffs]
    )
    features = snapshots.select(
        col("snapshot.cutoff").cast(DAY).alias("cutoff"),
        *LABELLED_FEATURES_SCHEMA.names,
    )
    writer = features.hint("rebalance", "cutoff").write.partitionBy("cutoff")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly to avoid stale data.
    for cutoff in takewhile(
        lambda day: lines.where(sold_before(day)).isEmpty(), sorted(cutoffs)
    ):
        write_parquet(features.drop("cutoff").limit(0), f"{path}/cutoff={cutoff}")
    return read_parquet(lines.sparkSession, path, FEATURES_BY_CUTOFF_SCHEMA)
