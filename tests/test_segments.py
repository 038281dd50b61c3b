import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spendcast.errors import InvalidRequestError
from spendcast.functions.scores import CHURN_RISK, MEDIUM, UNKNOWN, VIP
from spendcast.operators.campaigns import allocate_budget, select_target_customers
from spendcast.operators.reports import revenue_by_segment, top_decile_yield
from spendcast.operators.segments import decile_segments, percentile_segments
from spendcast.queries import segments as queries
from spendcast.queries import segments_sql
from tests.comparing import assert_same_rows, column_by_key, run_sql
from tests.samples import TIED_SPEND, predictions


def test_deciles_break_ties_by_numeric_customer_id(spark, many_partitions):
    segmented = decile_segments(predictions(spark, TIED_SPEND))
    deciles = column_by_key(segmented, "ltv_segment_rank")
    assert [deciles[key] for key in TIED_SPEND] == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
    ]
    assert_same_rows(
        revenue_by_segment(segmented),
        [(VIP, 3, 230.0), (MEDIUM, 5, 150.0), (CHURN_RISK, 5, 0.0)],
    )
    assert_same_rows(top_decile_yield(segmented), [(2, 170.0, 380.0, 170 / 380)])


def test_unscored_customers_are_not_ranked(spark):
    scores = predictions(spark, {1: 4.0, 2: None})
    assert_same_rows(decile_segments(scores), [(1, 4.0, 1, 1, CHURN_RISK)])
    assert column_by_key(
        decile_segments(scores, keep_unscored=True), "business_segment"
    ) == {1: CHURN_RISK, 2: UNKNOWN}


def test_spend_on_percentile_boundary_falls_in_lower_segment(spark):
    segmented = percentile_segments(predictions(spark, TIED_SPEND))
    assert_same_rows(segmented.select("p50", "p80").distinct(), [(20.0, 56.0)])
    assert_same_rows(
        revenue_by_segment(segmented),
        [(VIP, 3, 230.0), (MEDIUM, 3, 120.0), (CHURN_RISK, 7, 30.0)],
    )


def test_equal_spends_share_a_percentile_segment(spark):
    segmented = percentile_segments(predictions(spark, dict.fromkeys(range(9), 0.1)))
    assert set(column_by_key(segmented, "business_segment").values()) == {CHURN_RISK}


def test_percentile_thresholds_are_configurable(spark):
    scores = predictions(spark, {key: key for key in range(11)})
    segments = column_by_key(
        percentile_segments(scores, medium=10, vip=90), "business_segment"
    )
    assert Counter(segments.values()) == {CHURN_RISK: 2, MEDIUM: 8, VIP: 1}
    with pytest.raises(InvalidRequestError):
        percentile_segments(scores, medium=80, vip=50)


def test_target_list_stops_when_cumulative_spend_share_reaches_half(spark):
    assert_same_rows(
        select_target_customers(predictions(spark, dict.fromkeys(range(4), 5))),
        [(0, 1, 5.0, 0.25), (1, 2, 5.0, 0.5)],
    )
    assert select_target_customers(predictions(spark, {1: 0, 2: None})).isEmpty()


@pytest.mark.parametrize("spend", [0.1, 1 / 3, 1e-200, 1e200])
def test_target_list_is_unaffected_by_floating_point_error(
    spark, many_partitions, spend
):
    assert (
        select_target_customers(
            predictions(spark, dict.fromkeys(range(1000), spend))
        ).count()
        == 500
    )


def test_budget_is_allocated_proportionally_to_the_cent(spark, many_partitions):
    rng = random.Random(3)
    spend = {key: rng.choice([0, 1, rng.paretovariate(1)]) for key in range(700)}
    rows = allocate_budget(
        decile_segments(predictions(spark, spend)), Decimal("1000.01")
    ).collect()

    assert len(rows) == len(spend) and sum(
        row.customer_budget for row in rows
    ) == Decimal("1000.01")
    for row in rows:
        assert (
            abs(
                float(row.customer_budget)
                - 1000.01 * row.predicted_spend / sum(spend.values())
            )
            < 0.01
        )
        segment_rows = (
            other for other in rows if other.business_segment == row.business_segment
        )
        assert row.segment_budget == sum(
            other.customer_budget for other in segment_rows
        )


def test_no_budget_is_allocated_when_all_predictions_are_zero(spark):
    allocated = allocate_budget(
        decile_segments(predictions(spark, {1: 0, 2: 0})), Decimal(100)
    )
    assert column_by_key(allocated, "customer_budget") == {1: 0, 2: 0}


def test_marketing_budget_is_five_percent_of_lookback_revenue(spark, data_root):
    (summary,) = run_sql(
        segments_sql.FORECAST_SUMMARY, data_root / "sf0.001"
    ).to_pylist()
    allocated = queries.marketing_budget_allocation(spark, str(data_root / "sf0.001"))
    num_customers, budget = allocated.agg(count("*"), F.sum("customer_budget")).first()
    assert num_customers == summary["customers_modelled"]
    assert 0 <= summary["lookback_revenue"] / 20 - budget < Decimal("0.01")
