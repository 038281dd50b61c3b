from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import current_timestamp

from spendcast.errors import ConfigConflictError
from spendcast.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    get_checkpoint_dir,
)


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folder_is_under_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    assert first != second and first.startswith("hdfs:///shared/spendcast/job-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ConfigConflictError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_local_mode_falls_back_to_local_checkpoint_dir():
    assert Path(get_checkpoint_dir(session("local[2]", None))).is_dir()


def test_materialize_uses_reliable_checkpoint_and_returns_stable_rows(spark):
    df = materialize(spark.range(5).select(current_timestamp().cast("string")))
    assert df.collect() == df.collect()
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "analytics")
    results = run_concurrently(
        spark,
        lambda size: (spark.range(size).count(), sc.getLocalProperty("team")),
        range(9),
    )
    assert results == [(size, "analytics") for size in range(9)]
