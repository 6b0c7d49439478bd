from datetime import date
from itertools import product

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    clean,
    create_df,
    make_line,
    orders,
)
from tillroll.errors import NoDataError
from tillroll.operators import panels
from tillroll.operators.customers import RFM, features, rfm
from tillroll.operators.distributions import (
    box_statistics,
    quintile_scores,
    revenue_concentration,
)
from tillroll.operators.retention import at_risk_customers
from tillroll.operators.revenue import monthly_revenue, monthly_trend
from tillroll.operators.segments import assign_segments, rule_scenarios, segment_summary
from tillroll.operators.timeline import segments_as_of
from tillroll.queries.segments_sql import SEGMENT_RULE_SCENARIOS
from tillroll.queries.shop import Shop
from tillroll.settings import SegmentRules

RFM_SCHEMA = "CustomerID string, recency double, frequency bigint, monetary double"


def customers(spark, rfm_values):
    return create_df(
        spark,
        [(str(customer_id), *row) for customer_id, row in enumerate(rfm_values)],
        RFM_SCHEMA,
    )


def test_rfm_counts_calendar_days_and_rounds_half_up(spark):
    orders_df = orders(
        spark,
        make_line("7", "1", "2024-10-27 00:30:00", price="1.005"),
        make_line("7.0", "2", "2024-10-25 23:59:59"),
        make_line("7.0", "2", "2024-09-01"),
        make_line("7.0", "3", None),
        make_line(" 7", "4", None),
        make_line("nothing", "5", price="0.004"),
    )
    expected = [("7", 1.0, 1, 1.01), ("7.0", 3.0, 2, 30.0), (" 7", None, 1, 10.0)]
    assert_rows(rfm(orders_df).select("CustomerID", *RFM), expected)


def test_rfm_accepts_explicit_as_of_date(spark):
    assert (
        rfm(orders(spark, make_line(at="2024-05-01")), as_of=date(2024, 6, 1))
        .first()
        .recency
        == 31
    )


def test_rfm_raises_without_valid_dates(spark):
    with pytest.raises(NoDataError, match="date"):
        rfm(orders(spark, make_line(at="unknown")))


def test_features(spark):
    lines = clean(
        spark,
        make_line("1", "1", "2024-05-01 23:00:00", "1", "1.00", "A", country=None),
        make_line("1", "2", "2024-05-03 01:00:00", "2", "1.01", "A", country="Second"),
        make_line("2", "3", None, "3", "2", None, country="Only"),
    )
    assert_rows(
        features(lines),
        [
            ("1", 1.0, 2, 3.02, 1.51, 1.5, 1.01, 1, 2, "Second"),
            ("2", None, 1, 6.0, 6.0, 3.0, 2.0, 0, 0, "Only"),
        ],
    )


def expected_label(recency, frequency, monetary):
    rules = {
        "Champion": recency < 30 and monetary > 500,
        "Loyal Customer": recency < 60 and frequency > 8,
        "At-Risk Customer": recency > 120 and monetary > 200,
        "New / One-Time": frequency <= 2,
    }
    return next(
        (name for name, applies in rules.items() if applies), "Regular Customer"
    )


def test_segment_labels_at_threshold_boundaries(spark):
    grid = list(
        product(
            [29.0, 30.0, 59.0, 60.0, 120.0, 121.0],
            [2, 3, 8, 9],
            [200.0, 200.01, 500.0, 500.01],
        )
    )
    segmented_df = assign_segments(customers(spark, [*grid, (None, 1, 900.0)]))
    assert_rows(
        segmented_df.select(*RFM, "segment"),
        [(*values, expected_label(*values)) for values in grid],
    )


def test_segment_thresholds_are_configurable(spark):
    segmented_df = assign_segments(
        customers(spark, [(45.0, 1, 600.0)]), SegmentRules(champion_recency=46)
    )
    assert segmented_df.first().segment == "Champion"


def test_at_risk_list_has_higher_spend_threshold_than_segment(spark):
    rfm_values = [
        (121.0, 1, 500.5),
        (121.0, 1, 500.0),
        (120.0, 1, 900.0),
        (None, 1, 900.0),
    ]
    assert_rows(
        at_risk_customers(customers(spark, rfm_values)), [(1, "0", 501.0, 1, 121.0)]
    )


def test_segment_means_round_half_up(spark):
    rfm_values = [(61.0, 1, 0.1), (61.0, 1, 0.7), (61.0, 1, 0.6), (62.0, 1, 0.6)]
    assert_rows(
        segment_summary(assign_segments(customers(spark, rfm_values))),
        [("New / One-Time", 4, 2.0, 1.0, 61.3)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    spends = [0.1, 0.1, 0.2, 0.3, 0.6]
    segmented_df = assign_segments(
        customers(spark, [*((70.0, 1, spend) for spend in spends), (1.0, 4, 600.0)])
    )
    assert_rows(
        box_statistics(segmented_df).filter("metric = 'monetary'").drop("metric"),
        [
            ("New / One-Time", 5, 0.1, 0.1, 0.1, 0.2, 0.3, 0.6, 0.6, 0),
            ("Champion", 1, *[600.0] * 7, 0),
        ],
    )


def test_tied_values_get_same_quintile_score(spark):
    segmented_df = assign_segments(
        customers(
            spark, [(float(days), 1, 10.0 * min(days, 3)) for days in range(1, 6)]
        )
    )
    scores = quintile_scores(segmented_df).orderBy("CustomerID").collect()
    assert [row.rfm_code for row in scores] == ["511", "412", "313", "213", "113"]


def test_revenue_concentration_omits_empty_bands(spark):
    bands = revenue_concentration(
        customers(spark, [(1.0, 1, 10.0), (None, 1, 60.0), (1.0, 1, 30.0)])
    )
    assert_rows(
        bands,
        [
            (34, 1, 60.0, 60.0, 60.0),
            (67, 1, 30.0, 30.0, 90.0),
            (100, 1, 10.0, 10.0, 100.0),
        ],
    )


def test_point_in_time_segments_use_only_prior_orders(spark):
    orders_df = orders(
        spark,
        make_line(invoice="1", at="2024-01-31 23:59:00", price="600"),
        make_line(invoice="1", at="2024-02-01"),
        make_line(invoice="2", at=None),
        make_line(invoice="3", at="2024-12-01"),
    )
    as_of_dates = [
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 4, 1),
        date(2024, 12, 1),
    ]
    assert_rows(
        segments_as_of(orders_df, as_of_dates).drop("CustomerID"),
        [
            (as_of_dates[1], 1.0, 1, 600.0, "Champion", None),
            (as_of_dates[2], 60.0, 1, 610.0, "New / One-Time", "Champion"),
            (as_of_dates[3], 304.0, 2, 620.0, "At-Risk Customer", "New / One-Time"),
        ],
    )


def test_trend_compares_calendar_months_not_adjacent_rows(spark):
    prices = {
        "2023-01-09": "50",
        "2023-12-09": "0.2",
        "2024-01-09": "100",
        "2024-03-09": "100",
        None: "900",
    }
    monthly_df = monthly_revenue(
        orders(
            spark, *(make_line(at=day, price=price) for day, price in prices.items())
        )
    )
    assert_rows(
        monthly_trend(monthly_df),
        [
            ("2023-01", 50.0, None, None, False),
            ("2023-12", 0.0, None, None, False),
            ("2024-01", 100.0, None, 200.0, True),
            ("2024-03", 100.0, None, None, False),
        ],
    )


def test_segment_filter(spark):
    segmented_df = assign_segments(
        customers(spark, [(1.0, 1, 600.0), (70.0, 1, 1.0), (70.0, 1, 2.0)])
    )
    assert [
        panels.filter_segment(segmented_df, choice).count()
        for choice in ("All", "Champion")
    ] == [3, 1]
    assert_rows(panels.filter_choices(segmented_df.limit(0)), [("All", 1, 0, 0, None)])


def test_rule_scenarios_are_evaluated_in_batches(spark, awkward_shop):
    shop = Shop(spark, awkward_shop)
    segmented_df = shop.labelled()
    rule_sets = shop.table("segment_rules")
    assert_matches_sql(
        rule_scenarios(segmented_df, rule_sets, per_pass=1),
        awkward_shop,
        SEGMENT_RULE_SCENARIOS,
    )
    assert rule_scenarios(segmented_df, rule_sets.limit(0)).count() == 0
