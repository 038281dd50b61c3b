import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendcast.cli import main
from spendcast.models import spend
from spendcast.queries import updates_sql
from spendcast.schemas import LABELLED_FEATURES_SCHEMA
from spendcast.sources.exports import HEADER
from spendcast.streaming.lapses import LapseAlerts
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.samples import SAMPLE_INVOICE_LINES
from tests.xlsx_writer import build_yearly_workbook

CUTOFF_ARGS = ("--cutoff", "2011-06-01")


@pytest.fixture(autouse=True)
def few_trees(spark, monkeypatch):
    """Limit models to two trees. These tests cover CLI wiring; full-size models are tested separately."""
    original_boosted_trees = spend.boosted_trees
    monkeypatch.setattr(
        spend, "boosted_trees", lambda trees, rate: original_boosted_trees(2, rate)
    )


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def ledger(data_dir):
    return data_dir / "invoice_lines.parquet"


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def run(*args) -> None:
    assert main(list(map(str, args))) == 0


def test_batch_reads_workbooks_and_reuses_stages_on_rerun(
    spark, tmp_path, folder, database, caplog
):
    (tmp_path / "sales.xlsx").write_bytes(build_yearly_workbook(SAMPLE_INVOICE_LINES))
    for _ in range(2):
        run(
            "batch",
            tmp_path / "sales.xlsx",
            folder,
            "--format",
            "xlsx",
            *CUTOFF_ARGS,
            "--database",
            database,
        )
    assert_same_rows(
        spark.table(f"{database}.customer_predictions").select("customer_id"),
        [("1",), ("2",), ("10",)],
    )
    assert "Stage score: reused from run 1" in caplog.text


def test_publish_uses_batch_run_output(spark, ledger, folder, database, caplog):
    run("batch", ledger, folder, *CUTOFF_ARGS, "--database", database)
    run("publish", folder, "--database", f"{database}_again")
    assert_same_rows(
        *(
            spark.table(f"{name}.customer_predictions")
            for name in (database, f"{database}_again")
        )
    )
    assert "period_name=observation" in caplog.text


def test_unclosed_quote_fails_without_one_line_records_flag(
    spark, tmp_path, folder, caplog
):
    csv_record = "1,A,mug,2,2011-03-14 09:20:00,1.5,7.0,X\n"
    (tmp_path / "shop.csv").write_text(
        f"{HEADER}\n" + csv_record.replace("mug", '"mug') + csv_record * 3
    )
    assert main(["clean", str(tmp_path / "shop.csv"), folder, "--format", "csv"]) == 1
    assert "unclosed quote" in caplog.text and not Path(folder, "clean_lines").exists()
    run("clean", tmp_path / "shop.csv", folder, "--format", "csv", "--one-line-records")
    assert spark.read.parquet(f"{folder}/clean_lines").count() == 3


def test_clean_csv_files(spark, tmp_path, folder, caplog):
    (tmp_path / "shop.csv").write_text(
        f"{HEADER}\n1,A,mug,2,2011-03-14 09:20:00,1.5,7.0,X\ncut short\n"
    )
    run("clean", tmp_path / "shop.csv", folder, "--format", "csv")
    assert_same_rows(
        spark.read.parquet(f"{folder}/clean_lines").select("customer_id", "revenue"),
        [(7, 3)],
    )
    assert "status=field_count, count=1" in caplog.text


def test_forecast(ledger, caplog):
    run("forecast", ledger)
    assert (
        "Forecast of 3 months from 2011-09-01" in caplog.text
        and caplog.text.count("Top customer") == 5
    )


def test_forecast_with_segments_uses_page_defaults(spark, ledger, folder, caplog):
    run("forecast", ledger, "--segments", "--output", folder)
    assert (
        "Forecast of 6 months from 2011-08-01" in caplog.text
        and caplog.text.count("Top customer") == 10
    )
    assert "Days to forecast from: first=2009-12" in caplog.text
    assert "business_segment" in spark.read.parquet(folder).columns


def test_rejected_forecast_logs_error_and_exits_nonzero(ledger, folder, caplog):
    assert (
        main(["forecast", str(ledger), "--as-of", "2001-01-01", "--output", folder])
        == 1
    )
    assert (
        "nobody bought before 2001-01-01" in caplog.text and not Path(folder).exists()
    )


def test_error_message_identifies_missing_input(folder, database, caplog):
    assert (
        main(["publish", folder])
        == main(["dashboard", folder, "--database", database])
        == 1
    )
    assert f"{folder}/predictions" in caplog.text and database in caplog.text


def test_backfill(ledger, folder, caplog):
    run("backfill", ledger, folder, "--first", "2011-05-01", "--last", "2011-06-01")
    assert caplog.text.count("Stored snapshot") == 2


def test_merge_rerun_does_not_read_ledger(data_dir, ledger, folder, caplog):
    run(
        "merge", ledger, folder, *CUTOFF_ARGS, "--late", data_dir / "late_lines.parquet"
    )
    run(
        "merge",
        f"{folder}/no-such-ledger",
        folder,
        *CUTOFF_ARGS,
        "--late",
        data_dir / "late_lines.parquet",
    )
    assert caplog.text.count("already applied") == 3


def test_republish_is_idempotent_and_does_not_reread_ledger(
    spark, data_dir, ledger, folder, database, caplog
):
    options = (
        *CUTOFF_ARGS,
        "--late",
        data_dir / "late_lines.parquet",
        "--database",
        database,
    )
    published_files = []
    for input_path in (ledger, f"{folder}/no-such-ledger"):
        run("republish", input_path, folder, *options)
        published_files.append(
            spark.table(f"{database}.customer_predictions").inputFiles()
        )
    assert (
        published_files[0] == published_files[1]
        and caplog.text.count("Holdout split") == 1
    )
    assert spark.read.parquet(*published_files[0]).count() == len(
        run_sql(updates_sql.MERGE_LATE_FEATURES, data_dir)
    )
    assert caplog.text.count("changed_segments=") == 2


def test_follow_detects_lapses_for_successive_as_of_dates(spark, ledger, folder):
    for as_of in (date(2011, 12, 10), date(2012, 2, 1)):
        run("follow", ledger, folder, "--as-of", as_of)
        lapses_df = LapseAlerts(spark, f"{folder}/lapses", as_of).lapses()
        assert_same_rows(
            lapses_df, brute_force.lapses(pq.read_table(ledger).to_pylist(), as_of, 180)
        )
    assert spark.streams.active == []


def test_query(data_dir, capsys):
    run("query", "retention_rate", data_dir)
    assert "retention_pct" in capsys.readouterr().out
