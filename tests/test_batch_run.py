from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from spendcast.errors import InsufficientHistoryError, ConfigConflictError
from spendcast.models.spend import boosted_trees
from spendcast.plans.batch_run import (
    Run,
    make_external_scorer,
    make_model_scorer,
    run_batch,
    run_batch_from_workbooks,
)
from spendcast.schemas import INPUT_SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    CUTOFF,
    END,
    SAMPLE_INVOICE_LINES,
    create_dataframe,
    line,
    generate_churn_lines,
    predictions,
)
from tests.xlsx_writer import build_yearly_workbook


class RecordingTable:
    """Fake serving table that records every DataFrame loaded into it."""

    def __init__(self):
        self.loads = []

    def replace(self, df):
        self.loads.append(df)

    def read(self, spark):
        return self.loads[-1]


def get_file_mtimes(*directories: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in directory.rglob("*")
    }


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder):
    raw_df = create_dataframe(spark, SAMPLE_INVOICE_LINES)
    table = RecordingTable()
    scorer = make_external_scorer(
        predictions(spark, {1: 5.0, 2: 1.0, 3: 9.0, 10: None})
    )
    first_run = Run(spark, folder, CUTOFF, END)

    def fail_after_partial_write(features_df):
        scorer(features_df).limit(1).write.parquet(first_run.path("score"))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_batch(raw_df, first_run, table, fail_after_partial_write)
    assert table.loads == []
    mtimes_before = get_file_mtimes(Path(folder, "clean"), Path(folder, "features"))

    unreadable_df = raw_df.repartition(2).where(
        raise_error("the input was read again").isNull()
    )
    resumed = run_batch(unreadable_df, Run(spark, folder, CUTOFF, END), table, scorer)
    assert (
        get_file_mtimes(Path(folder, "clean"), Path(folder, "features"))
        == mtimes_before
    )
    assert_same_rows(
        resumed.reconcile(),
        [
            ("clean", 1, 12, 4, 249),
            ("features", 1, 3, 3, 107),
            ("score", 2, 2, 2, 100),
            ("publish", 2, 2, 2, 100),
        ],
    )
    baseline = run_batch(
        raw_df, Run(spark, f"{folder}-other", CUTOFF, END), RecordingTable(), scorer
    )
    assert_same_rows(resumed.publish, baseline.publish)

    run_batch(unreadable_df, Run(spark, folder, CUTOFF, END), table, scorer)
    assert len(table.loads) == 1


def test_rerun_with_different_cutoff_raises_config_conflict(spark, folder):
    Run(spark, folder, CUTOFF, END)
    with pytest.raises(ConfigConflictError, match="cutoff=2011-06-01"):
        Run(spark, folder, date(2011, 5, 1), END)


def test_does_not_publish_without_training_data(spark, folder):
    table = RecordingTable()
    with pytest.raises(InsufficientHistoryError):
        run_batch(
            create_dataframe(spark, [line(1, "2011-07-01")]),
            Run(spark, folder, CUTOFF, END),
            table,
        )
    assert table.loads == []


def test_end_to_end_from_workbooks_to_serving_table(spark, folder):
    rows = [
        {**row, "invoice_ts": row["invoice_ts"].replace(microsecond=0)}
        for row in generate_churn_lines(100)
    ]
    workbooks_df = create_dataframe(
        spark,
        [(1, "a.xlsx", build_yearly_workbook(rows)), (2, "b.xlsx", b"")],
        INPUT_SCHEMAS["workbooks"],
    )
    scorer = make_model_scorer(boosted_trees(trees=2, rate=0.3))
    published_df = run_batch_from_workbooks(
        workbooks_df, Run(spark, folder, CUTOFF, END), RecordingTable(), scorer
    ).publish
    expected = brute_force.labelled_features(rows, CUTOFF, END)
    assert_same_rows(
        published_df.select(published_df.columns[:6]),
        [(str(key), *map(float, values)) for key, *values in expected],
    )
    assert_same_rows(
        published_df.groupBy("ltv_segment_rank").count(),
        [(decile, 10) for decile in range(1, 11)],
    )
