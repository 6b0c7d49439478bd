"""Tests for audiences, association rules, recommendations and the star schema against Python and SQL references."""

import logging
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    clean,
    create_df,
    make_line,
    get_executed_plan,
    run_sql,
    watching_writes,
)
from tillroll.errors import ReconciliationError
from tillroll.models.baskets import mine_association_rules
from tillroll.models.recommendations import Recommender
from tillroll.plans import star
from tillroll.plans.campaigns import export_audiences
from tillroll.queries import marts, marts_sql, models, segments, segments_sql, shop_sql


def test_audiences_and_blocks_match_sql(spark, awkward_shop):
    members_df = segments.campaign_audiences(spark, awkward_shop)
    assert_matches_sql(
        members_df.drop("is_control"),
        awkward_shop,
        segments_sql.AUDIENCES_BEFORE_HOLDOUT,
    )


def test_one_control_customer_per_block_is_excluded_from_export(spark, tmp_path):
    champions = [(str(i), "Champion", 9000.0 - i) for i in range(6003)]
    labelled_df = create_df(
        spark, champions, "CustomerID string, segment string, monetary double"
    )
    members_df = export_audiences(labelled_df, str(tmp_path))
    control_ids = sorted(
        int(row.CustomerID) for row in members_df.filter("is_control").collect()
    )
    assert [i // 10 for i in control_ids] in (list(range(600)), list(range(601)))
    assert all(
        36 < [i % 10 for i in control_ids].count(position) < 84
        for position in range(10)
    )
    exported_df = spark.read.csv(f"{tmp_path}/audiences/loyalty", header=True).select(
        "CustomerID"
    )
    assert_rows(exported_df, [(str(i),) for i in set(range(6003)) - set(control_ids)])
    assert spark.read.parquet(f"{tmp_path}/control_customers").count() == len(
        control_ids
    )
    assert (
        spark.read.csv(f"{tmp_path}/audiences/winback", header=True).columns[0]
        == "CustomerID"
    )


def test_association_rules_match_brute_force(spark):
    rng = random.Random(1)
    baskets = [
        set(rng.choices("ABCDEFGé", range(16, 0, -2), k=rng.randint(1, 6)))
        for _ in range(150)
    ] + [{"rare"}]
    lines = [
        make_line(str(i % 2), str(i // 2), code=code)
        for i, basket in enumerate(baskets)
        for code in basket
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(sorted(basket), size)
    )
    expected = []
    for itemset, count in counts.items():
        for code in itemset if count >= 5 and len(itemset) > 1 else ():
            antecedent = [item for item in itemset if item != code]
            if (confidence := count / counts[tuple(antecedent)]) >= 0.2:
                expected.append(
                    (
                        antecedent,
                        code,
                        count,
                        count / 151,
                        confidence,
                        confidence * 151 / counts[(code,)],
                    )
                )
    rules = mine_association_rules(
        clean(spark, *lines, make_line(invoice="empty", code=None))
    ).collect()
    assert max(len(rule.antecedent) for rule in rules) >= 3
    assert sorted(rules) == [
        (*rule[:3], *map(pytest.approx, rule[3:])) for rule in sorted(expected)
    ]
    assert mine_association_rules(clean(spark, make_line())).isEmpty()


def test_large_baskets_use_spillable_aggregations(spark):
    bundle_baskets, *other_baskets = random.Random(2).sample(
        list(combinations(range(12), 5)), 400
    )
    lines = [
        make_line(invoice=str(basket), code=str(code))
        for code, baskets in enumerate(other_baskets)
        for basket in baskets
    ]
    lines += [
        make_line(invoice=str(basket), code=code)
        for basket in bundle_baskets
        for code in "ABC"
    ]
    plans = []
    with watching_writes(lambda df: plans.append(get_executed_plan(df))):
        rules = (
            mine_association_rules(clean(spark, *lines))
            .select("antecedent", "consequent", "baskets")
            .collect()
        )
    expected = [
        (sorted(set(itemset) - {code}), code, 5)
        for itemset in ("AB", "AC", "BC", "ABC")
        for code in itemset
    ]
    assert sorted(rules) == sorted(expected)
    assert plans and not any("ExistingRDD" in plan for plan in plans)


def test_recommends_products_bought_by_similar_customers(spark):
    products_by_group = {"tea": ["POT", "CUP", "STRAINER"], "garden": ["SPADE", "HOSE"]}
    buyers = [("tea", i) for i in range(40)] + [("garden", i) for i in range(44)]
    lines = [
        make_line(f"{group}{i}", code=code)
        for group, i in buyers
        for code in products_by_group[group]
    ]
    recommender = Recommender(
        clean(spark, *lines, make_line("new", code="POT"), make_line("new", code="CUP"))
    )
    offers, best_sellers = (
        [
            row.StockCode
            for row in df.filter("CustomerID = 'new'").orderBy("rank_no").collect()
        ]
        for df in (recommender.offers(), recommender.best_sellers)
    )
    assert (offers, best_sellers) == (
        ["STRAINER", "HOSE", "SPADE"],
        ["HOSE", "SPADE", "STRAINER"],
    )


def test_recommends_next_related_product_when_top_candidates_are_already_purchased(
    spark,
):
    purchased = [f"CUP{i}" for i in range(30)]
    popular = [f"SEED{i}" for i in range(10)]
    lines = [
        make_line(f"tea{i}", code=code)
        for i in range(40)
        for code in [*purchased, "STRAINER"]
    ]
    lines += [make_line(f"garden{i}", code=code) for i in range(44) for code in popular]
    offers_df = Recommender(
        clean(spark, *lines, *(make_line("heavy", code=code) for code in purchased))
    ).offers()
    offered_codes = [
        row.StockCode
        for row in offers_df.filter("CustomerID = 'heavy'").orderBy("rank_no").collect()
    ]
    assert offered_codes == ["STRAINER", *popular[:9]]


def test_offers_match_brute_force_without_joining_every_buyer_to_every_lift(spark):
    rng = random.Random(3)
    codes = [f"P{i}" for i in range(200)]
    purchases = {
        str(customer): rng.sample(codes[customer % 8 :: 8], rng.randint(1, 16))
        for customer in range(240)
    }
    purchases |= {"nearly all": codes[3:], "all": codes}
    lines = [
        make_line(customer, code=code)
        for customer, items in purchases.items()
        for code in items
    ]
    lines += [
        make_line(customer, "again", code=code)
        for customer, items in purchases.items()
        for code in items[:5]
    ]
    popularity = {
        code: sum(code in items for items in purchases.values()) / len(purchases)
        for code in codes
    }
    favourite_counts = Counter(
        favourite for items in purchases.values() for favourite in items[:5]
    )
    pair_counts = Counter(
        (favourite, code)
        for items in purchases.values()
        for favourite in items[:5]
        for code in items
    )

    def score(items: list[str], code: str) -> float:
        counts = [
            (pair_counts[favourite, code], favourite_counts[favourite])
            for favourite in items[:5]
            if pair_counts[favourite, code] > 1
        ]
        return round(
            popularity[code]
            + sum(
                max(0, (count - n * popularity[code]) / (n + 20)) for count, n in counts
            )
            / 5,
            12,
        )

    expected = {
        customer: sorted(
            (-score(items, code), code) for code in set(codes) - set(items)
        )[:10]
        for customer, items in purchases.items()
    }
    plans = []
    with watching_writes(lambda df: plans.append(get_executed_plan(df))):
        offers_df = Recommender(clean(spark, *lines)).offers()
    assert not re.search(
        r"Join \[favourite#\d+\], .* bar#",
        "\n".join([*plans, get_executed_plan(offers_df)]),
    )
    assert_rows(
        offers_df,
        [
            (customer, rank, code, -neg_score)
            for customer in expected
            for rank, (neg_score, code) in enumerate(expected[customer], 1)
        ],
    )


def test_offers_exclude_past_purchases_and_are_competitive_with_popularity_baseline(
    spark, sample_shop, caplog
):
    def get_purchases(table_name: str) -> set[tuple]:
        sql = f"{shop_sql.HISTORY_AND_FEED_CTES} SELECT CustomerID, StockCode FROM {table_name} WHERE StockCode IS NOT NULL"
        return set(run_sql(sample_shop, sql)[1])

    past_purchases = get_purchases("clean")
    future_purchases = get_purchases("feed_clean")
    buyer_counts = Counter(code for _, code in past_purchases)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        customer: [
            code for code in best_sellers if (customer, code) not in past_purchases
        ][:10]
        for customer in dict(past_purchases)
    }
    offers_by_customer = defaultdict(list)
    with caplog.at_level(logging.INFO, "tillroll"):
        for offer in sorted(
            models.product_recommendations(spark, sample_shop).collect()
        ):
            offers_by_customer[offer.CustomerID].append(offer)
    assert offers_by_customer.keys() == baseline.keys()
    for customer, offers in offers_by_customer.items():
        assert offers == sorted(
            offers, key=lambda offer: (-offer.score, offer.StockCode)
        )
        assert (
            len({(customer, offer.StockCode) for offer in offers} - past_purchases)
            == offers[-1].rank_no
            == 10
        )
        assert all(
            offer.hit == ((customer, offer.StockCode) in future_purchases)
            for offer in offers
        )
    hits = sum(offer.hit for offers in offers_by_customer.values() for offer in offers)
    baseline_hits = sum(
        (customer, code) in future_purchases
        for customer, codes in baseline.items()
        for code in codes
    )
    is_personalised = [
        any(offer.StockCode not in baseline[customer] for offer in offers)
        for customer, offers in offers_by_customer.items()
    ]
    assert hits >= 0.85 * baseline_hits and sum(is_personalised) > 0.25 * len(
        is_personalised
    )
    assert f"{hits} offers were taken up, against {baseline_hits}" in caplog.text


def test_star_schema_counts_each_line_once_per_dimension(spark, awkward_shop):
    members_df = marts.publish_star_schema(spark, awkward_shop)
    assert_matches_sql(
        members_df.drop("member_key"), awkward_shop, marts_sql.STAR_MEMBERS_WITHOUT_KEY
    )


def test_star_schema_allows_null_dates_and_rejects_missing_or_duplicate_dimension_rows(
    spark, tmp_path
):
    members_df = star.publish_star_schema(
        clean(spark, make_line(at=None, country=None)), str(tmp_path)
    )
    expected = [
        ("customer", "1", "Unlabelled"),
        ("product", "A", "MUG"),
        ("country", None, None),
        ("day", None, None),
    ]
    assert_rows(
        members_df.drop("member_key"), [(*member, 1, 10.0) for member in expected]
    )
    (country,) = spark.read.parquet(f"{tmp_path}/dim_country").collect()
    for num_copies in (0, 2):
        invalid_dim_df = create_df(
            spark, [country] * num_copies, "Country string, country_key bigint"
        )
        invalid_dim_df.write.mode("overwrite").parquet(f"{tmp_path}/dim_country")
        with pytest.raises(ReconciliationError, match=f"matches {num_copies} rows"):
            star.reconcile_dimension_totals(spark, str(tmp_path))
