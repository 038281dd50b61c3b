import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spendcast.functions.dates import (
    from_serial_days,
    timestamp_ntz_literal,
    month_starts,
    shift_months,
    full_days_between,
)
from spendcast.functions.numbers import money_text
from spendcast.functions.scores import (
    rank_to_decile,
    last_rank_in_decile,
    spend_from_score,
)
from spendcast.schemas import DOUBLE, LONG, MONEY, TIMESTAMP_NTZ, make_schema
from tests.samples import create_dataframe


def assert_column_results(spark, column_fn, data_type, cases: dict):
    input_df = create_dataframe(
        spark, [(value,) for value in cases], make_schema(value=data_type)
    )
    assert [
        row[0] for row in input_df.select(column_fn(col("value"))).collect()
    ] == list(cases.values())


def test_shift_months_clamps_day_and_preserves_time():
    assert shift_months(datetime(2011, 5, 31, 10, 30), -3) == datetime(
        2011, 2, 28, 10, 30
    )
    assert shift_months(date(2011, 2, 28), -3) == date(2010, 11, 28)
    assert shift_months(date(2011, 12, 31), 2) == date(2012, 2, 29)


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(0, 60))
def test_month_starts_returns_every_month_in_range(start_date, months):
    starts = month_starts(start_date, shift_months(start_date, months))
    assert len(set(starts)) == months + 1
    assert starts == sorted(starts) and starts[0] == start_date.replace(day=1)


def test_full_days_between_counts_complete_24_hour_periods(spark):
    cases = {
        datetime(2011, 5, 31, 10): 0,
        datetime(2011, 5, 31, 0, 0, 0, 1): 0,
        datetime(2011, 5, 31): 1,
        # This midnight falls in a DST gap in the session time zone.
        datetime(2010, 10, 17): 227,
    }
    assert_column_results(
        spark,
        lambda start: full_days_between(start, timestamp_ntz_literal(date(2011, 6, 1))),
        TIMESTAMP_NTZ,
        cases,
    )


def test_from_serial_days_rounds_to_nearest_second(spark):
    cases = {
        40162.605555555558: datetime(2009, 12, 15, 14, 32),
        40694.99999999: datetime(2011, 6, 1),
        0.0: datetime(1899, 12, 30),
        2958465.99999: datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys([2958465.9999999, 1e300, -1e300, math.nan, None]),
    }
    assert_column_results(spark, from_serial_days, DOUBLE, cases)


def test_spend_from_score_clamps_negatives_and_nulls_non_finite_values(spark):
    cases = {
        2.5: 2.5,
        -3.0: 0.0,
        **dict.fromkeys([None, math.nan, math.inf, -math.inf]),
    }
    assert_column_results(spark, spend_from_score, DOUBLE, cases)
    assert_column_results(
        spark, lambda score: money_text(spend_from_score(score)), DOUBLE, {-0.0: "0.00"}
    )


def test_money_text_rounds_half_to_even(spark):
    cases = {
        Decimal("12345.6"): "12,345.60",
        Decimal("0.125"): "0.12",
        Decimal("0.135"): "0.14",
    }
    assert_column_results(spark, money_text, MONEY, cases)


@pytest.mark.parametrize("count", [1, 2, 5, 10, 11, 13, 91, 1001])
def test_deciles_match_exact_arithmetic(spark, count):
    deciles = {
        rank: max(1, math.ceil(Fraction(10 * (rank - 1), max(count - 1, 1))))
        for rank in range(1, count + 1)
    }
    assert_column_results(
        spark, lambda rank: rank_to_decile(rank, count), LONG, deciles
    )
    for decile in range(1, 11):
        assert last_rank_in_decile(decile, count) == max(
            rank for rank in deciles if deciles[rank] <= decile
        )


def test_deciles_support_counts_beyond_int32_range(spark):
    count = 10**13 + 1
    assert_column_results(
        spark,
        lambda rank: rank_to_decile(rank, count),
        LONG,
        {7 * 10**12 + 1: 7, 7 * 10**12 + 2: 8, count: 10},
    )
