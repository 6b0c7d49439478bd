"""Test queries against hand-calculated results on a small retail dataset.

The latest sale is on 30 June 2024, so the recency reference date is 1 July. February and May have no sales.
"""

from datetime import date, datetime

import pytest

from tests.support import assert_rows, make_line, make_message, write_retail_dataset
from tillroll.functions.rules import AT_RISK, CHAMPION, NEW, REGULAR, UNLABELLED
from tillroll.queries import customers, sales, segments, streams

LINES = [
    make_line("ann", "1", "2024-01-01", quantity="10", price="10"),
    make_line(
        "ann", "2", "2024-03-01", quantity="2", price="100", code="B", description="JUG"
    ),
    make_line("ann", "3", "2024-06-30", quantity="30", price="10", country="Abroad"),
    make_line(
        "ann",
        "C1",
        "2024-03-11",
        quantity="-2",
        price="100",
        code="B",
        description="JUG",
    ),
    make_line("bob", "4", "2024-01-11", quantity="20", price="10", description="CUP"),
    make_line(
        "bob", "4", "2024-01-11", quantity="6", price="100", code="B", description="JUG"
    ),
    make_line("cy", "5", "2024-03-31", quantity="3", price="10"),
    make_line("cy", "6", "2024-04-10", quantity="2", price="10"),
    make_line(
        "cy", "C2", "2024-04-10", quantity="-1", price="5", code="B", description="JUG"
    ),
    make_line("dee", "7", None, quantity="5", price="10"),
]
EXPECTED = {
    customers.monthly_customer_flow: [
        ("2024-01", 2, 2, 0, 0, 900.0, 0.0, 0.0, 0),
        ("2024-02", 0, 0, 0, 0, 0.0, 0.0, 0.0, 2),
        ("2024-03", 2, 1, 0, 1, 30.0, 0.0, 200.0, 0),
        ("2024-04", 1, 0, 1, 0, 0.0, 20.0, 0.0, 1),
        ("2024-05", 0, 0, 0, 0, 0.0, 0.0, 0.0, 1),
        ("2024-06", 1, 0, 0, 1, 0.0, 0.0, 300.0, 0),
    ],
    customers.repeat_purchase_curve: [(0, 10, 1, 1, 100.0), (100, 60, 1, 1, 100.0)],
    customers.winback_list: [
        ("bob", 800.0, 172.0, datetime(2024, 1, 11), "4", ["B", "A"])
    ],
    customers.purchase_rhythm: [
        ("ann", CHAMPION, 1.0, 3, 90.5, 90.5, 121, False),
        ("cy", NEW, 82.0, 2, 10.0, 10.0, 10, True),
    ],
    customers.repeat_conversion: [
        ("2024-01", 2, 1, 50.0, 60.0),
        ("2024-03", 1, 1, 100.0, 10.0),
    ],
    customers.cohort_retention: [
        ("2024-01", 0, 2, 2, 100.0, 900.0),
        ("2024-01", 2, 2, 1, 50.0, 200.0),
        ("2024-01", 5, 2, 1, 50.0, 300.0),
        ("2024-03", 0, 1, 1, 100.0, 30.0),
        ("2024-03", 1, 1, 1, 100.0, 20.0),
    ],
    customers.invoice_baskets: [
        ("ann", "1", datetime(2024, 1, 1), 1, 1, 10.0, 100.0, 1, None),
        ("ann", "2", datetime(2024, 3, 1), 1, 1, 2.0, 200.0, 2, 60),
        ("ann", "3", datetime(2024, 6, 30), 1, 1, 30.0, 300.0, 3, 121),
        ("bob", "4", datetime(2024, 1, 11), 2, 2, 26.0, 800.0, 1, None),
        ("cy", "5", datetime(2024, 3, 31), 1, 1, 3.0, 30.0, 1, None),
        ("cy", "6", datetime(2024, 4, 10), 1, 1, 2.0, 20.0, 2, 10),
        ("dee", "7", None, 1, 1, 5.0, 50.0, 1, None),
    ],
    customers.multi_country_customers: [("ann", ["Abroad", "Home"], "Abroad", 50.0)],
    customers.top_customers: [
        (1, "bob", 800.0, 1, 172.0, 800.0, "Home"),
        (2, "ann", 600.0, 3, 1.0, 200.0, "Home"),
        (3, "cy", 50.0, 2, 82.0, 25.0, "Home"),
        (4, "dee", 50.0, 1, None, 50.0, "Home"),
    ],
    sales.description_conflicts: [("A", 2, "MUG", 700.0, 200.0)],
    sales.product_cancellations: [("B", 8.0, 3.0, 37.5, 205.0, 1.0, 10.0)],
    sales.country_revenue_share: [
        ("Home", 1, 1200.0, 80.0, 80.0),
        ("Abroad", 2, 300.0, 20.0, 100.0),
    ],
    sales.product_revenue_ranking: [
        ("B", "JUG", 1, 800.0, 8.0, 2, 800 / 15),
        ("A", "MUG", 2, 500.0, 50.0, 3, 1300 / 15),
        ("A", "CUP", 3, 200.0, 20.0, 1, 100.0),
    ],
    segments.cancellation_impact: [
        ("ann", 600.0, 1, 200.0, 400.0, CHAMPION, REGULAR),
        ("cy", 50.0, 1, 5.0, 45.0, NEW, NEW),
    ],
    segments.segment_migration: [
        (NEW, CHAMPION, 1, 600.0, 100 / 3),
        (NEW, AT_RISK, 1, 800.0, 100 / 3),
        (NEW, NEW, 1, 50.0, 100 / 3),
    ],
    segments.segment_country_mix: [
        ("Home", 1, 0, 1, 1, 0, 3, 1150.0),
        ("Abroad", 1, 0, 0, 0, 0, 1, 300.0),
    ],
    segments.segment_monthly_revenue: [
        ("2024-01", CHAMPION, 100.0, 1, 1, 100 / 9),
        ("2024-01", AT_RISK, 800.0, 1, 1, 800 / 9),
        ("2024-03", CHAMPION, 200.0, 1, 1, 2000 / 23),
        ("2024-03", NEW, 30.0, 1, 1, 300 / 23),
        ("2024-04", NEW, 20.0, 1, 1, 100.0),
        ("2024-06", CHAMPION, 300.0, 1, 1, 100.0),
        (None, UNLABELLED, 50.0, 1, 1, 100.0),
    ],
    segments.top_products_per_segment: [
        (CHAMPION, 1, "A", "MUG", 400.0, 40.0, 1),
        (CHAMPION, 2, "B", "JUG", 200.0, 2.0, 1),
        (AT_RISK, 1, "B", "JUG", 600.0, 6.0, 1),
        (AT_RISK, 2, "A", "CUP", 200.0, 20.0, 1),
        (NEW, 1, "A", "MUG", 50.0, 5.0, 1),
    ],
    # Inactivity gaps: ann has 60 and 121 days from 1 January and 1 March; bob has an ongoing gap of 172 days.
    # Each inactivity threshold requires a further 90-day observation window.
    customers.return_after_silence: [
        (30, False, 2, 1, 50.0),
        (60, False, 1, 1, 100.0),
        (30, True, 1, 0, 0.0),
        (60, True, 1, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory) -> str:
    return write_retail_dataset(tmp_path_factory.mktemp("small"), *LINES, *LINES[:4])


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_results(spark, small_shop, query):
    assert_rows(query(spark, small_shop), EXPECTED[query])


def test_customer_id_variants_include_unlabelled_ids(spark, tmp_path):
    data_dir = write_retail_dataset(
        tmp_path,
        make_line("7", price="400"),
        make_line("7.0", "2", None, price="400"),
        make_line("70"),
    )
    assert_rows(
        segments.customer_id_variants(spark, data_dir),
        [
            ("7", "7", 400.0, NEW, 2, 800.0, CHAMPION),
            ("7", "7.0", 400.0, UNLABELLED, 2, 800.0, CHAMPION),
        ],
    )


def test_repeat_purchase_curve_right_censors_recent_customers(spark, tmp_path):
    purchase_dates = {
        "quick": ["01-01", "01-06"],
        "slow": ["01-01", "01-31"],
        "never": ["01-01"],
        "recent": ["01-21"],
    }
    data_dir = write_retail_dataset(
        tmp_path,
        *(
            make_line(customer, day, f"2024-{day}")
            for customer, days in purchase_dates.items()
            for day in days
        ),
    )
    assert_rows(
        customers.repeat_purchase_curve(spark, data_dir),
        [(0, 5, 4, 1, 25.0), (0, 30, 2, 1, 62.5)],
    )


def test_mispriced_lines_differ_from_median_by_more_than_10x(spark, tmp_path):
    prices = ["0.029", "0.03", "0.2", "0.4", "3", "3.01"]
    data_dir = write_retail_dataset(
        tmp_path,
        *(make_line(quantity="2", price=price) for price in prices),
        make_line(code="B", price="900"),
    )
    outliers = sales.mispriced_lines(spark, data_dir).select(
        "UnitPrice", "usual_price", "direction", "excess_GBP"
    )
    assert sorted(outliers.collect()) == [
        (0.029, 0.3, "low", -0.542),
        (3.01, 0.3, "high", 5.42),
    ]


def test_daily_revenue_corrections_ignore_late_duplicates(spark, tmp_path):
    arrivals = [
        ("2024-05-01 11:00", "1.004"),
        ("2024-05-09", "1.004"),
        ("2024-05-09", "2.004"),
        ("2024-06-09", "2.0040"),
    ]
    messages = [
        make_message(message_id, received_at, price=price)
        for message_id, (received_at, price) in enumerate(arrivals)
    ]
    data_dir = write_retail_dataset(
        tmp_path, feed=[*messages, make_message(9, "2024-05-02", at="2024-05-02")]
    )
    assert_rows(
        streams.corrected_daily_revenue(spark, data_dir),
        [
            (date(2024, 5, 1), 1.0, 3, 1, 2, 3.01, 1, 2.01),
            (date(2024, 5, 2), 10.0, 0, 0, 1, 10.0, 1, 0.0),
        ],
    )
