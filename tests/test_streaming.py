"""Streaming results match the batch results regardless of micro-batch boundaries, failures and restarts."""

import csv
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    FEED_FIELDS,
    assert_matches_sql,
    assert_rows,
    make_line,
    make_message,
    raw,
    run_sql,
    stopping_before,
    write_parquet,
)
from tillroll.errors import NoDataError
from tillroll.models.scaling import MODEL_FEATURES
from tillroll.operators.cleaning import rejected_lines
from tillroll.queries import shop_sql, streams, streams_sql
from tillroll.queries.shop import Shop
from tillroll.sources.export import stream_export
from tillroll.sources.schemas import LINE_COLUMNS
from tillroll.sources.tables import stream_feed
from tillroll.streaming import feed
from tillroll.streaming.centres import CentreScoring, OnlineClusters
from tillroll.streaming.customers import CustomerSegments, WinbackAlerts


def land_feed_in_batches(data_dir: str, landing_dir: Path, num_batches: int = 2):
    """Write the feed to the landing directory one batch at a time, ignoring message arrival times."""
    feed_table = pq.read_table(f"{data_dir}/line_feed.parquet")
    landing_dir.mkdir()
    for batch_id, row_indices in enumerate(
        np.array_split(np.arange(len(feed_table)), num_batches)
    ):
        pq.write_table(
            feed_table.take(row_indices), landing_dir / f"{batch_id}.parquet"
        )
        yield batch_id


def delete_last_commit(job) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        for checksum_file in commits_dir.glob(f"*{last_batch_id}.crc*"):
            checksum_file.unlink()


def run_with_restarts(spark, job, data_dir: str, landing_dir: Path):
    """Restart the job for each input batch, replay the last batch, and return the result."""
    for _ in land_feed_in_batches(data_dir, landing_dir):
        job.run(stream_feed(spark, str(landing_dir)))
    delete_last_commit(job)
    return job.run(stream_feed(spark, str(landing_dir))).result()


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (feed.MonthlyRevenue, streams_sql.MONTHLY_FEED_REVENUE),
        (feed.WeeklyTopProducts, streams_sql.WEEKLY_TOP_PRODUCTS),
        (feed.FeedQuality, streams_sql.HOURLY_FEED_QUALITY),
    ],
    ids=["months", "products", "quality"],
)
def test_streaming_aggregates_match_batch_sql(
    spark, awkward_shop, tmp_path, kind, definition
):
    result = run_with_restarts(
        spark, kind(spark, str(tmp_path / "job")), awkward_shop, tmp_path / "landing"
    )
    assert_matches_sql(result, awkward_shop, definition)


def test_clean_and_rejected_lines_are_written_exactly_once(
    spark, awkward_shop, tmp_path
):
    job = feed.CleanLines(spark, str(tmp_path / "job"))
    result = run_with_restarts(spark, job, awkward_shop, tmp_path / "landing")
    assert_matches_sql(result, awkward_shop, streams_sql.CLEAN_FEED_LINES)
    expected = rejected_lines(Shop(spark, awkward_shop).feed()).collect()
    assert_rows(spark.read.parquet(f"{job.folder}/rejected"), expected)


def test_daily_revenue_quarantines_late_messages_exactly_once(
    spark, awkward_shop, tmp_path
):
    job = feed.DailyRevenue(spark, str(tmp_path / "job"))
    result = run_with_restarts(spark, job, awkward_shop, tmp_path / "landing")
    assert_matches_sql(result, awkward_shop, streams_sql.DAILY_REVENUE)
    late_ids = [
        row.message_id
        for row in spark.read.parquet(f"{job.folder}/late_messages").collect()
    ]
    assert (
        len(late_ids)
        == len(set(late_ids))
        == result.agg(F.sum("late_messages")).first()[0]
    )


def test_late_message_corrections_are_idempotent(spark, awkward_shop, tmp_path):
    job = feed.CorrectedDailyRevenue(spark, str(tmp_path / "job"))
    run_with_restarts(spark, job, awkward_shop, tmp_path / "landing")
    assert_matches_sql(job.result(), awkward_shop, streams_sql.CORRECTED_DAILY_REVENUE)


def test_product_reenters_top_n_with_cumulative_revenue(spark, tmp_path):
    sales = [("A", "10"), ("B", "15"), ("A", "6")]
    for batch_id, (code, price) in enumerate(sales):
        path = tmp_path / "landing" / f"{batch_id}.parquet"
        write_parquet(
            path,
            [make_message(batch_id, "2024-05-01", code=code, price=price)],
            FEED_FIELDS,
        )
        os.utime(path, (batch_id, batch_id))
    job = feed.WeeklyTopProducts(spark, str(tmp_path / "job"))
    job.list_length = 1
    result = job.run(
        stream_feed(spark, str(tmp_path / "landing"), bytes_per_trigger=1)
    ).result()
    assert job.table.last_batch() == 2
    assert_rows(result.select("rank_no", "StockCode", "revenue_GBP"), [(1, "A", 16.0)])


def test_feed_file_with_old_mtime_is_still_read(spark, tmp_path):
    job = feed.MonthlyRevenue(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    write_parquet(
        landing_dir / "fresh.parquet",
        [make_message(1, "2024-05-01", customer="1")],
        FEED_FIELDS,
    )
    job.run(stream_feed(spark, str(landing_dir)))
    write_parquet(
        landing_dir / "restored.parquet",
        [make_message(2, "2024-05-01", customer="2")],
        FEED_FIELDS,
    )
    os.utime(landing_dir / "restored.parquet", (1, 1))
    assert_rows(
        job.run(stream_feed(spark, str(landing_dir))).result(),
        [("2024-05", 20.0, 1, 2)],
    )


def test_export_files_are_read_once_regardless_of_mtime(spark, tmp_path):
    files = [
        [make_line("1"), make_line("1", country="Côte")],
        [make_line("1", quantity="1.0"), make_line("2"), ("cut", "short")],
    ]
    (tmp_path / "landing").mkdir()
    job = feed.CountryRevenue(spark, str(tmp_path / "job"))
    assert not job.run(stream_export(spark, str(tmp_path / "landing"))).table.exists()
    for file_index, records in enumerate(files):
        path = tmp_path / "landing" / f"{file_index}.csv"
        with open(path, "w", encoding="latin-1", newline="") as file:
            csv.writer(file).writerows([LINE_COLUMNS, *records])
        if file_index:
            os.utime(path, (0, 0))
        (query,) = job.start(stream_export(spark, str(path.parent)))
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            [LINE_COLUMNS, *records]
        )
    assert_rows(job.result(), [("Home", 20.0, 2), ("Côte", 10.0, 1)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_customer_segments_recover_from_failure_at_each_step(
    spark, awkward_shop, tmp_path
):
    job = CustomerSegments(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    job.start_from(Shop(spark, awkward_shop).history())
    failure_points = [
        ("transactions/batch", "totals/slot"),
        ("counted/batch", "current/slot"),
    ]
    for batch_id in land_feed_in_batches(awkward_shop, landing_dir):
        for failure_point in failure_points[batch_id]:
            with stopping_before(failure_point):
                job.run(stream_feed(spark, str(landing_dir)))
        job.run(stream_feed(spark, str(landing_dir)))
    assert_matches_sql(
        job.result(), awkward_shop, streams_sql.CURRENT_CUSTOMER_SEGMENTS
    )


def test_job_raises_if_not_bootstrapped_from_history(spark, awkward_shop, tmp_path):
    with pytest.raises(NoDataError, match="history"):
        CustomerSegments(spark, str(tmp_path)).run(
            Shop(spark, awkward_shop).feed_stream()
        )


def test_centre_scoring(spark, awkward_shop, tmp_path):
    tables = Shop(spark, awkward_shop)
    job = CentreScoring(
        spark, str(tmp_path / "job"), tables.table("start_centres")
    ).start_from(tables.history())
    result = run_with_restarts(spark, job, awkward_shop, tmp_path / "landing")
    assert_matches_sql(result, awkward_shop, streams_sql.FEED_CUSTOMER_CENTRES)


def test_returning_customer_triggers_one_alert_and_metrics_keep_updating(
    spark, tmp_path
):
    history = raw(
        spark,
        make_line("lapsed", at="2024-01-01", price="501"),
        make_line("active", at="2024-06-30"),
    )
    job = WinbackAlerts(spark, str(tmp_path / "job")).start_from(history)
    purchases = [
        [
            ("lapsed", "2024-07-09"),
            ("lapsed", "2024-06-30 23:59:00"),
            ("lapsed", None),
            ("active", "2024-07-09"),
        ],
        [("lapsed", "2024-07-09"), ("lapsed", "2024-07-01")],
    ]
    for batch_id, batch in enumerate(purchases):
        messages = [
            make_message(batch_id, "2024-07-10", customer=customer, at=event_time)
            for customer, event_time in batch
        ]
        write_parquet(
            tmp_path / "landing" / f"{batch_id}.parquet", messages, FEED_FIELDS
        )
        with stopping_before("current/slot"):
            job.run(stream_feed(spark, str(tmp_path / "landing")))
        job.run(stream_feed(spark, str(tmp_path / "landing")))
    return_date = col("returned_at").cast("date").cast("string")
    assert_rows(
        job.alerts.read().withColumn("returned_at", return_date),
        [("lapsed", "2024-07-09")],
    )
    assert_rows(
        job.result().withColumn("returned_at", return_date),
        [("lapsed", "2024-07-01", 182, 1, 20.0)],
    )


def current_features(data_dir: str) -> pd.DataFrame:
    select_list = ", ".join(MODEL_FEATURES)
    columns, rows = run_sql(
        data_dir,
        f"{shop_sql.HISTORY_AND_FEED_CTES} SELECT CustomerID, {select_list} FROM all_labelled",
    )
    return pd.DataFrame(rows, columns=columns).set_index("CustomerID")


def test_online_centroids_equal_cluster_means(spark, awkward_shop, tmp_path):
    job = OnlineClusters(spark, str(tmp_path / "job")).start_from(
        Shop(spark, awkward_shop).history()
    )
    centroid_history = run_with_restarts(
        spark, job, awkward_shop, tmp_path / "landing"
    ).toPandas()
    assert centroid_history.groupby("batch").cluster.apply(
        sorted
    ).to_dict() == dict.fromkeys(range(3), [0, 1, 2, 3])
    current = (
        centroid_history[centroid_history.is_current].set_index("cluster").sort_index()
    )
    assignments = job.members().toPandas().set_index("CustomerID").cluster
    features = current_features(awkward_shop)
    assert sorted(assignments.index) == sorted(features.index)
    assert list(current.customers) == list(features.groupby(assignments).size())
    np.testing.assert_allclose(
        current[list(MODEL_FEATURES)], features.groupby(assignments).mean(), atol=1e-8
    )
    initial_centroids = np.stack(
        centroid_history[centroid_history.batch == 0].sort_values("cluster").centre
    )
    np.testing.assert_allclose(
        current.drift,
        np.linalg.norm(np.stack(current.centre) - initial_centroids, axis=1),
    )


def test_online_centroids_fit_current_features_better_than_initial_centroids(
    spark, sample_shop
):
    centroid_history = streams.stream_online_clusters(spark, sample_shop).toPandas()
    features = current_features(sample_shop)

    def compute_inertia(centroids: pd.DataFrame) -> float:
        deltas = (
            features.to_numpy()[:, None] - centroids[list(MODEL_FEATURES)].to_numpy()
        )
        return (
            np.square(deltas / features.std().to_numpy()).sum(axis=2).min(axis=1).sum()
        )

    assert compute_inertia(
        centroid_history[centroid_history.is_current]
    ) < compute_inertia(centroid_history[centroid_history.batch == 0])
