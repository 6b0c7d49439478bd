"""Product recommendations: a popularity baseline plus lift from customers with the same favourites.

Each customer is represented by a few favourite products. Counting co-occurrences per favourite, instead
of per pair of purchases, keeps the cost linear in the number of purchases, even for very large customers.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from tillroll.operators.ranking import with_rank, top_n_per_group
from tillroll.operators.sizing import broadcast_if_small, small_tasks
from tillroll.operators.skew import salt
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

PURCHASE_KEY = ["CustomerID", "StockCode"]
FAVOURITES = 5
# Smoothing prior: a pseudo-count of average customers that shrinks the lifts of rare favourites towards zero.
AVERAGE_CUSTOMERS = 20
# Round scores so that floating-point summation order does not affect the ranking.
SCORE_PLACES = 12
# Number of salt buckets per favourite when counting co-occurrences.
FAN_PARTS = 4
# Number of consecutive popularity ranks in each page (lookup map) of a favourite's lifts.
RANKS_PER_PAGE = 64


def _share_band(share: Column) -> Column:
    """Bucket a share on a log2 scale, so each band spans a factor of two."""
    return floor(log2(share)).cast("int")


def _rank_page(place: Column) -> Column:
    return floor(place / RANKS_PER_PAGE).cast("int")


class Recommender:
    """Recommender trained on clean lines that have a stock code. Offers include ``rank_no`` and ``score``.

    Products are identified by popularity rank (``place``). Each customer is one row of rank arrays,
    so row size is bounded by the catalogue size regardless of how many lines the customer has.
    """

    def __init__(self, lines: DataFrame, count: int = 10):
        self.lines, self.count = lines, count
        with small_tasks(lines):
            grouped = lines.dropna(subset="StockCode").groupBy(*PURCHASE_KEY)
            purchases = materialize(
                grouped.agg(F.count("*").alias("line_count")), "purchases"
            )
            buyer_counts = materialize(
                purchases.groupBy("StockCode").agg(F.count("*").alias("buyers")),
                "buyers",
            )
            popularity = with_rank(
                buyer_counts, [desc("buyers"), "StockCode"]
            ).withColumn("place", col("rank_no").cast("int"))
            popularity = broadcast_if_small(
                materialize(popularity.select("place", "StockCode", "buyers"), "chart")
            )
            self.customers = materialize(
                self._described(
                    purchases.join(popularity, "StockCode"), buyer_counts.count()
                ),
                "tastes",
            )
        self.chart = popularity.select(
            "place",
            "StockCode",
            (col("buyers") / self.customers.count()).alias("share"),
        )
        unpurchased = self.customers.select(
            "CustomerID", posexplode("unbought").alias("before", "place")
        )
        self.best_sellers = unpurchased.join(self.chart, "place").select(
            "CustomerID",
            (col("before") + 1).alias("rank_no"),
            "StockCode",
            col("share").alias("score"),
        )

    def _described(self, purchases: DataFrame, n_products: int) -> DataFrame:
        """Build customer profiles of ``owned`` products, ``favourites`` and top ``unbought`` best sellers.

        For a customer who bought n products, only the top n + ``count`` best sellers need checking.
        """
        preference_window = Window.partitionBy("CustomerID").orderBy(
            desc("line_count"), xxhash64(*PURCHASE_KEY), "StockCode"
        )
        favourite = when(
            row_number().over(preference_window) <= FAVOURITES, col("place")
        )
        top_ranks = sequence(lit(1), least(size("owned") + self.count, lit(n_products)))
        return (
            purchases.repartition("CustomerID")
            .withColumn("favourite", favourite)
            .groupBy("CustomerID")
            .agg(
                collect_list("place").alias("owned"),
                collect_list("favourite").alias("favourites"),
            )
            .withColumn(
                "unbought",
                F.slice(sort_array(array_except(top_ranks, "owned")), 1, self.count),
            )
        )

    def _lifts(self) -> DataFrame:
        """Return the products with a positive ``lift`` for each ``favourite``.

        Lift is the smoothed purchase rate among customers with that favourite (``fans``), minus the
        product's overall purchase rate (``share``).
        """
        favourites = self.customers.select(
            "CustomerID", "owned", explode("favourites").alias("favourite")
        )
        favourite_counts = materialize(
            favourites.groupBy("favourite").agg(F.count("*").alias("fans")), "fans"
        )
        # Repartition while purchases are still arrays, so the exploded pairs are pre-aggregated before their shuffle.
        salted = favourites.repartition("favourite", salt(["CustomerID"], FAN_PARTS))
        pairs = salted.select("favourite", explode("owned").alias("place")).filter(
            "favourite <> place"
        )
        cooccurrences = pairs.groupBy("favourite", "place").count().filter("count > 1")
        lift = (col("count") - col("fans") * col("share")) / (
            col("fans") + AVERAGE_CUSTOMERS
        )
        pair_stats = cooccurrences.join(self.chart, "place").join(
            broadcast_if_small(favourite_counts), "favourite"
        )
        return pair_stats.select(
            "favourite", "place", "share", lift.alias("lift")
        ).filter("lift > 0")

    def _contenders(self, lifts: DataFrame) -> DataFrame:
        """Generate candidates: the ranks (``places``) of all products a customer could be offered, however unpopular.

        An offer's score is at least the threshold ``bar``, the share of the customer's last ``unbought`` best
        seller, and at most its own share plus its largest lift. Each customer is joined only to the lifts whose
        score range overlaps their threshold's band, rather than to every lift of their favourites.
        """
        tolerance = 10.0**-SCORE_PLACES
        upper_bound = col("share") + col("lift") + tolerance
        banded_lifts = lifts.withColumn(
            "band",
            explode(sequence(_share_band(col("share")), _share_band(upper_bound))),
        )
        lift_candidates = (
            self.customers.select(
                "CustomerID", "favourites", array_max("unbought").alias("last_place")
            )
            .join(
                self.chart.select("place", "share").toDF("last_place", "bar"),
                "last_place",
            )
            .select(
                "CustomerID",
                "last_place",
                "bar",
                explode("favourites").alias("favourite"),
            )
            .withColumn("band", _share_band(col("bar")))
            .join(banded_lifts.hint("merge"), ["favourite", "band"])
            .filter((col("place") > col("last_place")) & (upper_bound >= col("bar")))
            .groupBy("CustomerID")
            .agg(collect_set("place").alias("risers"))
        )
        candidate_ranks = coalesce(
            concat("unbought", array_except("risers", "owned")), "unbought"
        )
        return self.customers.join(lift_candidates, "CustomerID", "left").select(
            "CustomerID", "favourites", candidate_ranks.alias("places")
        )

    @staticmethod
    def _summed_lifts(candidates: DataFrame, lifts: DataFrame) -> DataFrame:
        """Return one row per customer and candidate ``place``, with ``lift`` summed over their favourites."""
        lift_map = map_from_entries(collect_list(struct("place", "lift")))
        pages = lifts.groupBy("favourite", _rank_page(col("place")).alias("page")).agg(
            lift_map.alias("entries")
        )
        candidate_lifts = transform(
            "places", lambda place: coalesce(col("entries")[place], lit(0.0))
        )
        zeros = array_repeat(lit(0.0), size("places"))
        total_lifts = aggregate(
            collect_list("lifts"), zeros, lambda acc, x: zip_with(acc, x, try_add)
        )
        return (
            candidates.withColumn(
                "page", explode(array_distinct(transform("places", _rank_page)))
            )
            .withColumn(
                "places",
                F.filter("places", lambda place: _rank_page(place) == col("page")),
            )
            .withColumn("favourite", explode("favourites"))
            # Force a sort-merge join: Spark sizes exploded rows by their small source table and would broadcast them.
            .join(pages.hint("merge"), ["favourite", "page"], "left")
            .select("CustomerID", "places", candidate_lifts.alias("lifts"))
            .repartition("CustomerID")
            .groupBy("CustomerID", "places")
            .agg(total_lifts.alias("lifts"))
            .select(
                "CustomerID",
                inline(arrays_zip("places", "lifts")).alias("place", "lift"),
            )
        )

    def offers(self) -> DataFrame:
        """Return each customer's top offers. ``score`` estimates the purchase rate among similar customers."""
        with small_tasks(self.lines):
            lifts = materialize(self._lifts(), "lifts")
            candidates = self._summed_lifts(
                materialize(self._contenders(lifts), "contenders"), lifts
            )
            score = F.round(col("share") + col("lift") / FAVOURITES, SCORE_PLACES)
            scored = candidates.join(self.chart, "place").select(
                *PURCHASE_KEY, score.alias("score")
            )
            top_offers = top_n_per_group(
                scored, "CustomerID", [desc("score"), "StockCode"], self.count
            )
            return materialize(
                top_offers.select("CustomerID", "rank_no", "StockCode", "score"),
                "offers",
            )


def backtest_offers(
    lines: DataFrame, test_lines: DataFrame, count: int = 10
) -> DataFrame:
    """Train on ``lines`` and flag each offer as a ``hit`` if the customer bought the product in ``test_lines``.

    Logs the hit count alongside that of a baseline that offers each customer their unpurchased best sellers.
    """
    recommender = Recommender(lines, count)
    with small_tasks(lines):
        test_purchases = materialize(
            test_lines.select(*PURCHASE_KEY, lit(True).alias("hit")).distinct(),
            "later_purchases",
        )
        offers = materialize(
            recommender.offers()
            .join(test_purchases, PURCHASE_KEY, "left")
            .fillna(False, "hit"),
            "tested",
        )
        hit_counts = (
            offers.filter("hit").count(),
            recommender.best_sellers.join(test_purchases, PURCHASE_KEY).count(),
        )
    log.info("%d offers were taken up, against %d of the best sellers", *hit_counts)
    return offers.select("CustomerID", "rank_no", "StockCode", "score", "hit")
