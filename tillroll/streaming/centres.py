"""Streaming jobs that assign customers to cluster centres, using scaling fitted once on historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    first,
    inline,
    lag,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    zip_with,
)

from tillroll.incremental.customers import CustomerTotalsStore
from tillroll.incremental.ledger import HISTORY_BATCH
from tillroll.models.centres import centre_table, assign_nearest_centre
from tillroll.models.kmeans import ClusterModel
from tillroll.models.scaling import Z_COLUMNS, Scaling
from tillroll.operators.cleaning import valid_lines
from tillroll.operators.customers import day_after
from tillroll.settings import Settings
from tillroll.sources.state import AppendOnlyTable, select_join_keys
from tillroll.streaming.customers import BootstrappedStreamJob


class CentreScoring(BootstrappedStreamJob):
    """Assign every customer with a valid line in the feed to the nearest fixed centre.

    All of these customers are rescored after each batch, because recency changes with the as-of date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start_centres: DataFrame,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, folder, settings)
        self.start_centres = start_centres
        self.totals = CustomerTotalsStore(spark, folder, settings.cleaning)
        self.in_feed = AppendOnlyTable(
            spark, f"{folder}/customers_in_feed", "CustomerID string"
        )

    def opening(self, history: DataFrame) -> DataFrame:
        self.totals.start_from(history)
        Scaling.fit(self.totals.features()).save(self.spark, self.folder)
        return self._scores()

    def following(self, messages: DataFrame, batch_id: int) -> DataFrame:
        self.totals.add(messages, batch_id)
        customer_ids = (
            valid_lines(messages, self.settings.cleaning)
            .select("CustomerID")
            .distinct()
        )
        self.in_feed.append_unseen(customer_ids, ["CustomerID"], batch_id)
        return self._scores()

    def _scores(self) -> DataFrame:
        customers = self.totals.features().join(
            select_join_keys(self.in_feed.read(), "CustomerID"),
            "CustomerID",
            "left_semi",
        )
        scaling = Scaling.load(self.spark, self.folder)
        return assign_nearest_centre(customers, self.start_centres, scaling).drop(
            "centre_name"
        )


class OnlineClusters(BootstrappedStreamJob):
    """Sequential k-means, fitted once on historical data and updated incrementally from the feed.

    For each customer with new lines, the old feature vector is removed from its cluster and the new one
    is added to the nearest cluster. Only these customers are reassigned, yet every centre remains the
    exact mean of its members, no customer is counted twice, and cluster IDs are stable. As in any online
    fit, results depend on how the data is batched. Recency is always measured from the historical as-of
    date: elapsed time shifts all customers equally and preserves distances, so it is only added to the
    reported recency.

    The result has one row per batch and cluster: its size (``customers``), how many ``joined`` and
    ``left``, its ``centre`` in standardised and original units, and its ``drift``, the standardised
    distance from the initial centre. ``is_current`` marks the latest batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        super().__init__(spark, folder, settings)
        self.totals = CustomerTotalsStore(spark, folder, settings.cleaning)
        feature_schema = ", ".join(f"{name} double" for name in Z_COLUMNS)
        schema = f"CustomerID string, assigned_in int, cluster int, {feature_schema}, bucket int"
        self.assignments = AppendOnlyTable(
            spark, f"{folder}/assignments", schema, partition="bucket"
        )

    def opening(self, history: DataFrame) -> DataFrame:
        self.totals.start_from(history)
        fit_date = self.totals.last_sale_day()
        model = ClusterModel.fit(self.totals.features(fit_date), self.settings.clusters)
        model.scaling.save(self.spark, self.folder)
        empty_clusters = centre_table(self.spark, model.centres).withColumn(
            "customers", lit(0)
        )
        return self._with_drift(
            self._moved(empty_clusters, model, fit_date, HISTORY_BATCH), HISTORY_BATCH
        )

    def following(self, messages: DataFrame, batch_id: int) -> DataFrame:
        self.totals.add(messages, batch_id)
        centre_history = self.table.read()
        current = centre_history.filter("is_current").select(
            "cluster", "centre", "customers"
        )
        centres = tuple(tuple(row.centre) for row in sorted(current.collect()))
        model = ClusterModel(Scaling.load(self.spark, self.folder), centres)
        updated = self._moved(
            current,
            model,
            centre_history.agg(date_sub(F.min("as_of"), 1)).first()[0],
            batch_id,
        )
        return self._with_drift(
            centre_history.select(*updated.columns).unionByName(updated), batch_id
        )

    def members(self) -> DataFrame:
        """Return the latest ``cluster`` assignment for each customer."""
        latest_cluster = max_by("cluster", "assigned_in")
        return (
            self.assignments.read()
            .groupBy("CustomerID")
            .agg(latest_cluster.alias("cluster"))
        )

    def _transfers(
        self, model: ClusterModel, fit_date: date, batch_id: int
    ) -> DataFrame:
        """Reassign the customers updated in this batch and return size and feature-sum deltas per cluster."""
        changed = self.totals.features(fit_date).filter(col("changed_in") == batch_id)
        assignment_cols = ["cluster", *Z_COLUMNS]
        assigned = model.assign(changed).select(
            "CustomerID", lit(batch_id).alias("assigned_in"), *assignment_cols
        )
        new_assignments = self.assignments.append(
            assigned.select("*", self.totals.bucket), batch_id
        )
        customer_window = Window.partitionBy("CustomerID").orderBy("assigned_in")
        transitions = (
            self.assignments.possible_matches(new_assignments, ["CustomerID"])
            .withColumn("was", lag(struct(*assignment_cols)).over(customer_window))
            .filter(col("assigned_in") == batch_id)
        )
        sign = col("sign")
        addition = struct(lit(1).alias("sign"), *assignment_cols)
        retraction = struct(lit(-1).alias("sign"), "was.*")
        cluster_changed = ~col("was.cluster").eqNullSafe(col("cluster"))
        return (
            transitions.select(
                cluster_changed.alias("switched"), inline(array(addition, retraction))
            )
            .groupBy("cluster")
            .agg(
                count_if(col("switched") & (sign > 0)).alias("joined"),
                count_if(col("switched") & (sign < 0)).alias("left"),
                array(*(F.sum(sign * col(name)) for name in Z_COLUMNS)).alias("gain"),
            )
        )

    def _moved(
        self, clusters: DataFrame, model: ClusterModel, fit_date: date, batch_id: int
    ) -> DataFrame:
        """Apply this batch's deltas to the previous ``clusters`` and return the updated rows."""
        old_size = col("customers")
        new_size = old_size + col("joined") - col("left")
        mean = zip_with(
            "centre", "gain", lambda value, delta: (value * old_size + delta) / new_size
        )
        last_sale_date = self.totals.last_sale_day()
        return (
            clusters.join(self._transfers(model, fit_date, batch_id), "cluster", "left")
            .fillna(0, ["joined", "left"])
            .withColumns(
                {
                    "customers": new_size,
                    "centre": coalesce(when(new_size > 0, mean), "centre"),
                }
            )
            .select(
                lit(batch_id).alias("batch"),
                day_after(last_sale_date).alias("as_of"),
                *("cluster", "customers", "joined", "left", "centre"),
                *model.scaling.in_plain_units(col("centre")),
            )
            .withColumn("recency", col("recency") + (last_sale_date - fit_date).days)
        )

    @staticmethod
    def _with_drift(centre_history: DataFrame, batch_id: int) -> DataFrame:
        initial_centre = first("centre").over(
            Window.partitionBy("cluster").orderBy("batch")
        )
        squared_diffs = (
            (col("centre")[i] - initial_centre[i]) ** 2 for i in range(len(Z_COLUMNS))
        )
        return centre_history.withColumns(
            {"drift": sqrt(sum(squared_diffs)), "is_current": col("batch") == batch_id}
        )
