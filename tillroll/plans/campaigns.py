"""Customer-level marketing exports: win-back lists, audiences, segment snapshots and cluster assignments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, to_json

from tillroll.models.kmeans import ClusterModel
from tillroll.models.scaling import Z_COLUMNS, filter_complete_features
from tillroll.operators.audiences import CAMPAIGNS, build_campaign_audiences
from tillroll.operators.customers import rfm
from tillroll.operators.orders import order_totals
from tillroll.operators.retention import winback_list
from tillroll.operators.timeline import month_end_snapshots
from tillroll.settings import ClusterSettings, LapsedRule, SegmentRules
from tillroll.sources.marts import write_csv
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import replace_partitions, write_table


def export_winback_list(
    lines: DataFrame, output_dir: str, rule: LapsedRule = LapsedRule()
) -> DataFrame:
    """Overwrite the ``winback_list`` CSV directory, serializing the favourite codes as a JSON array."""
    lapsed = materialize(
        winback_list(lines, rfm(order_totals(lines)), rule=rule), "winback_list"
    )
    write_csv(
        lapsed.withColumn("favourite_codes", to_json("favourite_codes")),
        f"{output_dir}/winback_list",
    )
    return lapsed


def export_audiences(
    labelled: DataFrame, output_dir: str, rule: LapsedRule = LapsedRule()
) -> DataFrame:
    """Overwrite ``control_customers`` and each campaign's CSV directory under ``audiences``; return all members."""
    members = materialize(build_campaign_audiences(labelled, rule), "audiences")
    # Write the control group first, so that no audience is exported without a record of its holdout.
    write_table(
        members.filter("is_control").drop("is_control"),
        f"{output_dir}/control_customers",
    )
    for campaign in CAMPAIGNS:
        recipients = members.filter((col("campaign") == campaign) & ~col("is_control"))
        write_csv(
            recipients.select("CustomerID", "monetary", "block_no"),
            f"{output_dir}/audiences/{campaign}",
        )
    return members


def backfill_snapshots(
    orders: DataFrame,
    output_dir: str,
    rules: SegmentRules = SegmentRules(),
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write each customer's month-end segments to ``segment_snapshots`` and return the full table.

    The table is partitioned by month. If ``months`` is given, only those partitions are overwritten.
    """
    snapshots = month_end_snapshots(orders, rules)
    path = f"{output_dir}/segment_snapshots"
    if months is None:
        return write_table(snapshots, path, partition="month")
    return replace_partitions(
        snapshots.filter(col("month").isin(*months)), path, "month"
    )


def fit_and_save(
    customers: DataFrame, model_dir: str, settings: ClusterSettings = ClusterSettings()
) -> None:
    """Fit the scaler and cluster model on a feature table, and save them with the training customer IDs."""
    ClusterModel.fit(customers, settings).save(customers.sparkSession, model_dir)
    write_table(
        filter_complete_features(customers).select("CustomerID"),
        f"{model_dir}/fitted_customers",
    )


def score_with_saved_model(
    customers: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score a feature table with the model in ``model_dir`` and overwrite ``cluster_assignments``."""
    spark = customers.sparkSession
    training_customers = spark.read.parquet(f"{model_dir}/fitted_customers").withColumn(
        "is_new", lit(False)
    )
    assignments = (
        ClusterModel.load(spark, model_dir)
        .assign(
            customers.join(training_customers, "CustomerID", "left").fillna(
                True, "is_new"
            )
        )
        .withColumn("features", array(*Z_COLUMNS))
        .select("CustomerID", "is_new", "features", "cluster", "centre", "sq_distance")
    )
    return write_table(assignments, f"{output_dir}/cluster_assignments")
