"""Query tests on small synthetic datasets with hand-computed results: ties, month ends and boundary timestamps."""

import math
from datetime import date, datetime

import pytest

from spendcast.functions.scores import CHURN_RISK, MEDIUM, VIP
from spendcast.queries import all_queries
from tests.comparing import assert_same_rows
from tests.samples import line, write_tables

LAST_OF_MAY = "2011-05-31 23:59:59.999999"
FIRST_OF_JUNE = "2011-06-01 00:00"
LAST_OF_NOVEMBER = "2011-11-30 23:59:59.999999"
FIRST_OF_DECEMBER = "2011-12-01 00:00"
JULY, AUGUST, SEPTEMBER, OCTOBER = (date(2011, month, 1) for month in (7, 8, 9, 10))

# Ranks 1 to 6 fall in deciles 1, 2, 4, 6, 8 and 10. Customers 2 and 9 tie at 0, and 4, 10 and 30 at 50.
SCORES = [
    (2, -5.0),
    (9, 0.0),
    (3, 10.0),
    (4, 50.0),
    (10, 50.0),
    (30, 50.0),
    (7, math.nan),
    (8, None),
]
# Per customer: recency, frequency, monetary and tenure at the cutoff, and post-cutoff spend:
# 2: 0, 2, 30, 31 and 5    3: 1, 0, 4, 1 and 0    4: 10, 1, 40, 10 and 15    10: 366, 1, 60, 366 and 0
# Customer 30 is new and spends 40, customer 9 has no purchases, and customer 7 has no valid score.
INVOICE_LINES = [
    line(2, "2011-05-01 00:00", "1", 1, "10", country="B"),
    line(2, LAST_OF_MAY, "2", 2, "10", country="C"),
    line(2, FIRST_OF_JUNE, "3", 1, "5", country="B"),
    line(3, "2011-05-31 00:00", None, 1, "4"),
    line(3, FIRST_OF_DECEMBER, "4", 1, "99", country="B"),
    line(4, "2011-05-22 00:00", "5", 1, "20", country="B"),
    line(4, "2011-05-22 00:00", "5", 1, "20", country="A"),
    line(4, LAST_OF_NOVEMBER, "6", 3, "5", country="B"),
    line(10, "2010-05-31 00:00", "7", 1, "60", country="A"),
    line(10, "2011-07-01 00:00", "C7", 1, "60", country="A"),
    line(30, "2011-07-01 00:00", "8", 1, "40", country="A"),
    line(7, "2011-01-01 00:00", "9", 1, "1", country="A"),
    line(7, "2011-07-01 00:00", "10", 1, "1000", country="A"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, defaulting to ``INVOICE_LINES`` and ``SCORES``."""

    def run_query(query_name, **tables):
        write_tables(
            {"invoice_lines": INVOICE_LINES, "customer_scores": SCORES} | tables,
            tmp_path,
        )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_baseline_comparison(run):
    # Customers 2, 3, 4 and 10 spent 5, 0, 15 and 0, a variance of 37.5. Only customer 10 has tenure over 183 days.
    assert_same_rows(
        run("baseline_comparison"),
        [
            ("model", 4, 25.0, math.sqrt(962.5), 1 - 962.5 / 37.5, 110.0, 20),
            ("repeat_last", 4, 13.5, math.sqrt(316.5), 1 - 316.5 / 37.5, 74.0, 20),
            ("run_rate", 4, 21.0, math.sqrt(541.5), 1 - 541.5 / 37.5, 104.0, 20),
        ],
    )


def test_decile_spend_ranges(run):
    # Of 21 tied customers, the first three fall in decile 1 and each remaining decile gets two.
    lines = [
        line(customer_id, FIRST_OF_JUNE, price=price)
        for customer_id, price in {1: "100", 3: "10", 20: "7", 21: "7"}.items()
    ]
    ranges_df = run(
        "decile_spend_ranges",
        invoice_lines=lines,
        customer_scores=[(customer_id, 1.0) for customer_id in range(1, 22)],
    )
    assert_same_rows(
        ranges_df,
        [
            (1, 2, 5, 10, 55, 82),
            *((decile, *[0] * 5) for decile in range(2, 10)),
            (10, *[7] * 5),
        ],
    )


def test_revenue_by_market(run):
    expected = [
        ("C", CHURN_RISK, 1, 0.0),
        (None, CHURN_RISK, 2, 10.0),
        ("A", MEDIUM, 2, 100.0),
        (None, VIP, 1, 50.0),
    ]
    assert_same_rows(run("revenue_by_market"), expected)


def test_repurchase_curve(run):
    # Repurchases occur after 2, 2 and 8 days. The last purchases are right-censored at 0, 2 and 18 days.
    times_by_customer = {
        1: ["20 09:00", "20 18:00", "22 00:00", "30 23:59"],
        2: ["10 23:59", "12 00:00"],
        3: ["28 12:00"],
    }
    lines = [
        line(customer_id, f"2011-11-{day_time}")
        for customer_id, times in times_by_customer.items()
        for day_time in times
    ] + [line(3, FIRST_OF_DECEMBER)]
    expected = [(0, 6, 0, 0.0), (2, 5, 2, 0.4), (8, 2, 1, 0.7), (18, 1, 0, 0.7)]
    assert_same_rows(run("repurchase_curve", invoice_lines=lines), expected)


def test_cohort_value(run):
    lines = [
        *[line(1, "2011-09-30 23:59:59", price="5")] * 2,
        line(1, LAST_OF_NOVEMBER, price="6"),
        line(2, "2011-09-01 00:00", price="20"),
        line(2, FIRST_OF_DECEMBER),
        line(3, "2011-08-01 00:00", "C1"),
        line(3, "2011-10-01 00:00", price="8"),
    ]
    september_cohort = [
        (SEPTEMBER, 0, 2, 2, 30, 15.0),
        (SEPTEMBER, 1, 2, 0, 0, 15.0),
        (SEPTEMBER, 2, 2, 1, 6, 18.0),
    ]
    october_cohort = [(OCTOBER, 0, 1, 1, 8, 8.0), (OCTOBER, 1, 1, 0, 0, 8.0)]
    assert_same_rows(
        run("cohort_value", invoice_lines=lines), september_cohort + october_cohort
    )


def test_retention_by_horizon(run):
    rows = {row[:2]: row[2:] for row in run("retention_by_horizon").collect()}
    assert len(rows) == 12 * 12 + sum(range(12))
    assert rows[date(2010, 5, 1), 12] == (0, 0, 0, None)
    assert rows[date(2011, 5, 1), 2] == (2, 0, 0, 0)
    assert rows[date(2011, 5, 1), 3] == (2, 1, 1000, 50)
    assert rows[date(2011, 6, 1), 1] == (5, 1, 5, 20)
    assert rows[date(2011, 6, 1), 6] == (5, 3, 1020, 60)
    assert rows[date(2011, 11, 1), 1] == (6, 1, 15, pytest.approx(100 / 6))


def test_segment_migration(run):
    # July's thresholds are 20 and 26. August has no valid rows. September's are 5 and 6.6, so ties fall in the lower segment.
    july_uploads = [
        (1, JULY, "a", 99.0),
        (2, JULY, "a.0", 10.0),
        (3, JULY, "b", 20.0),
        (4, JULY, "c", 30.0),
    ]
    invalid_uploads = [
        (5, JULY, "c", math.nan),
        (6, AUGUST, "", 1.0),
        (7, AUGUST, "x" * 51, 1.0),
    ]
    september_uploads = [
        (8, SEPTEMBER, "a", 9.0),
        (9, SEPTEMBER, "B", 5.0),
        (10, SEPTEMBER, "c", 5.0),
    ] * 2
    uploads = [
        *july_uploads,
        *invalid_uploads,
        *september_uploads,
        (11, SEPTEMBER, "d", -3.0),
    ]
    transitions = [
        (CHURN_RISK, VIP, 1),
        (CHURN_RISK, "Absent", 1),
        (VIP, CHURN_RISK, 1),
        ("Absent", CHURN_RISK, 2),
    ]
    assert_same_rows(
        run("segment_migration", score_uploads=uploads),
        [(SEPTEMBER, *transition) for transition in transitions],
    )


def test_feature_drift(run):
    # Recency, frequency, monetary and tenure in February: customer 1 has (0, 1, 10, 0) and 2 has (10, 1, 30, 10).
    # In August: customer 1 has (1, 2, 30, 181), 2 has (191, 1, 30, 191), and new customer 3 has (181, 1, 60, 181).
    lines = [
        line(1, "2011-01-31 00:00:01", "1", price="10"),
        line(2, "2011-01-22 00:00", "2", price="30"),
        line(3, "2011-02-01 00:00", "3", price="60"),
        line(1, "2011-07-31 00:00", "4", price="20"),
        line(2, "2011-08-01 00:00", "5"),
    ]
    assert_same_rows(
        run("feature_drift", invoice_lines=lines),
        [
            ("recency", 5.0, 373 / 3, 2, 2 / 3),
            ("frequency", 1.0, 4 / 3, 1, 1 / 3),
            ("monetary", 20.0, 40.0, 1, 0.5),
            ("tenure", 5.0, 553 / 3, 3, 1.0),
        ],
    )


def test_rfm_cell_distribution(run):
    # Quintile boundaries: recency 0.8, 6.4, 66.4, 194; frequency 0.8, 1, 1, 1.2; monetary 3.4, 19.6, 34, 44.
    rfm_cells = {2: (5, 5, 3), 3: (4, 1, 2), 4: (3, 2, 4), 7: (2, 2, 1), 10: (1, 2, 5)}
    spend = {2: 5, 3: 0, 4: 15, 7: 1000, 10: 0}
    assert_same_rows(
        run("rfm_cell_distribution"),
        [
            (
                *rfm_cells[customer_id],
                1,
                int(spend[customer_id] > 0),
                spend[customer_id],
            )
            for customer_id in rfm_cells
        ],
    )


def test_forecast_coverage(run):
    guest_lines = [line(None, "2011-06-30 23:59:59", price="7.5")] * 2
    lines = [*INVOICE_LINES, *guest_lines, line(30, "2011-01-01", "C1"), line(30, None)]
    assert_same_rows(
        run("forecast_coverage", invoice_lines=lines),
        [
            (date(2011, 6, 1), "known", 1, 5, 0.25),
            (date(2011, 6, 1), "guest", 0, 15, 0.75),
            (JULY, "known", 1, 1000, 25 / 26),
            (JULY, "new", 1, 40, 1 / 26),
            (date(2011, 11, 1), "known", 1, 15, 1.0),
        ],
    )


def test_forecast_request_checks(run):
    cases = {
        (None, " "): (SEPTEMBER, 3, date(2011, 6, 1), 7, 3, "ok"),
        (" 2011-05-31 ", "03"): (date(2011, 5, 31), 3, date(2011, 2, 28), 2, 3, "ok"),
        ("2011-12-01", "1"): (date(2011, 12, 1), 1, date(2011, 11, 1), 10, 1, "ok"),
        ("2011-12-02", "1"): (
            date(2011, 12, 2),
            1,
            date(2011, 11, 2),
            10,
            2,
            "out_of_range",
        ),
        ("2010-05-31", "1"): (
            date(2010, 5, 31),
            1,
            date(2010, 4, 30),
            0,
            0,
            "no_history",
        ),
        ("2011-01-01", "6"): (
            date(2011, 1, 1),
            6,
            date(2010, 7, 1),
            1,
            0,
            "no_training_data",
        ),
        ("2011-02-29", "13"): (None, None, None, None, None, "bad_date"),
        ("2011-9-1", "3"): (None, 3, None, None, None, "bad_date"),
        ("2011-09-01", "1.0"): (SEPTEMBER, None, None, None, None, "bad_horizon"),
    }
    result_df = run(
        "forecast_request_checks",
        forecast_requests=[
            (request_id, *raw_inputs) for request_id, raw_inputs in enumerate(cases)
        ],
    )
    assert_same_rows(
        result_df,
        [(request_id, *expected) for request_id, expected in enumerate(cases.values())],
    )


def test_lookback_revenue_by_day(run):
    prices = {
        "2011-02-27 23:59:59": "1",
        "2011-02-28 00:00": "10",
        "2011-05-31 00:00": "100",
        FIRST_OF_JUNE: "1000",
    }
    lines = [line(1, invoice_ts, price=price) for invoice_ts, price in prices.items()]
    rows = {
        row[0]: row[1:]
        for row in run("lookback_revenue_by_day", invoice_lines=lines).collect()
    }
    assert len(rows) == 2 + 31 + 30 + 31 + 1
    assert rows[date(2011, 2, 27)] == (date(2010, 11, 27), 0, 0)
    assert rows[date(2011, 5, 27)] == (date(2011, 2, 27), 11, 2)
    assert (
        rows[date(2011, 5, 28)] == rows[date(2011, 5, 31)] == (date(2011, 2, 28), 10, 1)
    )
    assert rows[date(2011, 6, 1)] == (date(2011, 3, 1), 100, 1)


def test_rfm_from_orders(run):
    order_times = {
        1: "2001-01-01",
        2: "2001-01-31 10:00",
        3: "2001-02-01",
        4: "2001-08-01",
    }
    orders = [
        (order_key, 1, datetime.fromisoformat(order_ts))
        for order_key, order_ts in order_times.items()
    ]
    orders += [
        (5, 2, datetime(2001, 3, 1)),
        (6, None, datetime(2001, 1, 1)),
        (7, 1, None),
    ]
    valid_items = [
        (1, 1, 2.0, "N"),
        (1, 1, 2.0, "N"),
        (2, 1, 1.0, None),
        *((order_key, 1, 4.0, "r") for order_key in range(3, 9)),
    ]
    excluded_items = [
        (1, 1, 9.0, "R"),
        (1, 1, math.nan, "N"),
        (1, 1, -1.0, "N"),
        (1, 2, 1.0, "N"),
        (1, 3, 1.0, "N"),
    ]
    features_df = run(
        "rfm_from_orders",
        orders=orders,
        lineitem=valid_items + excluded_items,
        part=[(1, 2.5), (2, math.inf)],
    )
    assert_same_rows(features_df, [(1, 0, 2, 12.5, 31, 10.0)])


def test_rfm_from_events(run):
    def make_event(event_id, day, hour=0, value=1.0, user_id=1, event_type="purchase"):
        return (
            event_id,
            day and datetime(2024, 1, day, hour),
            user_id,
            event_type,
            value,
        )

    purchases = [
        make_event(1, 11, value=2.5),
        make_event(1, 11, value=2.5),
        make_event(2, 20, 10),
        make_event(3, 21, value=7.0),
    ]
    excluded_events = [
        make_event(4, 31),
        make_event(5, None),
        make_event(6, 1, value=math.nan),
        make_event(7, 1, event_type="Purchase"),
    ]
    excluded_events += [
        make_event(8, 1, value=0.0),
        make_event(9, 1, user_id=None),
        make_event(10, 22, user_id=2),
    ]
    assert_same_rows(
        run("rfm_from_events", events=purchases + excluded_events),
        [(1, 0, 2, 6.0, 10, 7.0)],
    )


def test_decile_gains(run):
    assert_same_rows(
        run("decile_gains"),
        [
            (10, 1, 1, 50.0, 40, 40 / 60, 4.0),
            (8, 1, 0, 50.0, 0, 40 / 60, 0.0),
            (6, 1, 1, 50.0, 15, 55 / 60, 1.5),
            (4, 1, 0, 10.0, 0, 55 / 60, 0.0),
            (2, 1, 0, 0.0, 0, 55 / 60, 0.0),
            (1, 1, 1, 0.0, 5, 1.0, 0.5),
        ],
    )


def test_segment_profile(run):
    churn_risk_stats = {
        "recency": (0, 0.5, 1),
        "frequency": (0, 1, 2),
        "monetary": (4, 17, 30),
        "tenure": (1, 16, 31),
    }
    medium_stats = {
        "recency": (10, 188, 366),
        "frequency": (1, 1, 1),
        "monetary": (40, 50, 60),
        "tenure": (10, 188, 366),
    }
    profiles = {CHURN_RISK: churn_risk_stats, MEDIUM: medium_stats}.items()
    expected = [
        (segment, feature, 2, *map(float, values))
        for segment, stats in profiles
        for feature, values in stats.items()
    ]
    assert_same_rows(run("segment_profile"), expected)


def test_churn_risk_customers(run):
    assert_same_rows(
        run("churn_risk_customers"),
        [(2, 1, 0.0, 0, 2, 30, 31), (3, 4, 10.0, 1, 0, 4, 1)],
    )


def test_segment_rule_agreement(run):
    # The median is 30 and the 80th percentile is 50, which no score exceeds.
    expected = [
        (CHURN_RISK, CHURN_RISK, 3, 10.0),
        (MEDIUM, MEDIUM, 2, 100.0),
        (VIP, MEDIUM, 1, 50.0),
    ]
    assert_same_rows(run("segment_rule_agreement"), expected)
