"""Tests that extreme values that pass cleaning are summed exactly and do not fail any job."""

from datetime import date

import pytest

from tests.support import (
    FEED_FIELDS,
    assert_rows,
    make_line,
    make_message,
    write_parquet,
    write_retail_dataset,
)
from tillroll.errors import NoDataError
from tillroll.queries import customers, marts, quality, sales, segments
from tillroll.sources.tables import stream_feed
from tillroll.streaming.feed import MonthlyRevenue


def test_aggregations_preserve_decimal_precision(spark, tmp_path):
    shop = write_retail_dataset(
        tmp_path,
        make_line("1", price="1.004999999"),
        make_line("2", code="B", quantity="0.333333333333"),
    )
    assert_rows(
        customers.rfm_table(spark, shop).select("CustomerID", "monetary"),
        [("1", 1.0), ("2", 3.33)],
    )
    units_by_code = dict(
        marts.top_products_mart(spark, shop).select("StockCode", "units_sold").collect()
    )
    assert units_by_code == {"A": 1.0, "B": 0.333333333333}


@pytest.mark.parametrize("price", [1e15, 1e40])
def test_extreme_price_is_summed_without_overflow(spark, tmp_path, price):
    shop = write_retail_dataset(
        tmp_path,
        make_line("1", price=repr(price)),
        make_line("1", price="2.5"),
        make_line("2"),
    )
    assert sorted(
        row.monetary for row in customers.rfm_table(spark, shop).collect()
    ) == [10, price + 2.5]
    assert quality.revenue_bridge(spark, shop).first().revenue_GBP == price + 12.5
    assert sales.country_revenue_share(spark, shop).first()[2:] == (
        price + 13,
        100,
        100,
    )
    assert sorted(
        row.pct for row in segments.segment_revenue_share(spark, shop).collect()
    ) == [0, 100]
    assert max(
        row.max_value for row in segments.segment_box_stats(spark, shop).collect()
    ) == pytest.approx(price)


def test_extreme_price_does_not_block_stream(spark, tmp_path):
    for i, price in enumerate(["1e15", "7"]):
        write_parquet(
            tmp_path / f"feed/{i}.parquet",
            [make_message(i, "2024-05-01", price=price)],
            FEED_FIELDS,
        )
        job = MonthlyRevenue(spark, str(tmp_path / "job")).run(
            stream_feed(spark, str(tmp_path / "feed"))
        )
    assert job.result().collect() == [("2024-05", 1e15 + 7, 1, 1)]


def test_rfm_excludes_sales_after_as_of_cutoff(spark, tmp_path):
    customer_lines = [
        make_line("1", "1", "2024-03-01"),
        make_line("1", "2", "2024-04-01"),
        make_line("1", "3", None),
    ]
    shop = write_retail_dataset(
        tmp_path, *customer_lines, make_line("2", at="2024-05-04")
    )
    assert_rows(
        customers.rfm_table(spark, shop, date(2024, 4, 1)), [("1", 31.0, 2, 20.0)]
    )


def test_rfm_with_explicit_as_of_date_raises_without_dated_lines(spark, tmp_path):
    with pytest.raises(NoDataError):
        customers.rfm_table(
            spark, write_retail_dataset(tmp_path, make_line(at=None)), date(2024, 4, 1)
        )


def test_handles_sale_on_max_date(spark, tmp_path):
    shop = write_retail_dataset(
        tmp_path, make_line("1", at="9999-12-31"), make_line("2", at="9999-12-01")
    )
    assert_rows(
        customers.rfm_table(spark, shop), [("1", 1.0, 1, 10.0), ("2", 31.0, 1, 10.0)]
    )
    assert_rows(
        segments.segment_history(spark, shop),
        [("9999-12", "New / One-Time", 2, 20.0, 2)],
    )
