import math
import random
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from tablewright.frames import create_local_df
from tablewright.jobs.pricing import products, willingness
from tablewright.jobs.pricing.products import (
    optimal_price_percent,
    pricing_recommendations,
    wtp_score_model,
)
from tests.awkward import write_tables
from tests.sql import connect_duckdb
from tests.support import rows

PERCENTS = range(products.LOWEST_PERCENT, products.HIGHEST_PERCENT + 1)

# Mean squared error of a baseline that predicts the historical acceptance rate, grouped by discounted or not.
BASELINE_ERROR_SQL = """
WITH quotes AS (
    SELECT quoted_at < '2024-06-01' AS past, coalesce(quoted_price < list_price, false) AS discounted,
           accepted::INT AS outcome
    FROM price_quotes
), rates AS (SELECT discounted, avg(outcome) AS rate FROM quotes WHERE past GROUP BY 1)
SELECT avg(pow(outcome - rate, 2)) FROM quotes JOIN rates USING (discounted) WHERE NOT past
"""


def generate_quotes():
    """Yield quotes, 20% held out. Customer 0 tends to accept up to 90% of list price, and customer 1 up to 110%."""
    rng = random.Random(1)
    for quote_id in range(600):
        price = rng.randrange(70, 130)
        customer_id = quote_id % 2
        yield {
            "quote_id": quote_id,
            "customer_id": customer_id,
            "product_id": 1,
            "quoted_at": datetime(2024, 5 if quote_id % 5 else 6, 1),
            "list_price": Decimal(100),
            "quoted_price": Decimal(price),
            "accepted": price < rng.gauss(90 + 20 * customer_id, 10),
        }


def test_every_new_quote_gets_one_probability(spark, data_dir):
    scores = wtp_score_model(spark, data_dir).collect()
    new_quotes = connect_duckdb(data_dir).sql(
        "SELECT quote_id, customer_id, accepted FROM price_quotes WHERE quoted_at >= '2024-06-01'"
    )
    assert sorted(row[:3] for row in scores) == sorted(new_quotes.fetchall())
    assert all(0 <= row.wtp_score <= 1 for row in scores)


def test_scores_beat_baseline_on_holdout_and_are_deterministic(
    spark, configure, sample_tables
):
    scores_df = wtp_score_model(spark, sample_tables)
    mse = fmean(
        (row.accepted - row.wtp_score) ** 2
        for row in scores_df.dropna(subset="accepted").collect()
    )
    assert (
        mse
        < 0.9 * connect_duckdb(sample_tables).sql(BASELINE_ERROR_SQL).fetchall()[0][0]
    )

    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert rows(wtp_score_model(spark, sample_tables)) == rows(scores_df)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    quotes = list(generate_quotes())
    flipped_quotes = [
        quote | {"accepted": quote["accepted"] ^ (quote["quoted_at"].month == 6)}
        for quote in quotes
    ]
    original_scores, flipped_scores = (
        rows(
            wtp_score_model(spark, write_tables(tmp_path / name, price_quotes=table)),
            "quote_id",
            "wtp_score",
        )
        for name, table in (("given", quotes), ("flipped", flipped_quotes))
    )
    assert original_scores == flipped_scores


@pytest.mark.parametrize("slope", [-0.3, -0.06, -0.011, 0.0, 0.02])
def test_optimal_price_percent_matches_brute_force_search(spark, slope):
    def expected_revenue(log_odds, percent):
        return percent / (1 + math.exp(-log_odds - slope * (percent - 100)))

    log_odds_df = spark.range(-90, 90).select((col("id") / 10).alias("log_odds"))
    for log_odds, best in log_odds_df.withColumn(
        "best", optimal_price_percent(col("log_odds"), slope)
    ).collect():
        assert (
            best
            == max(
                (expected_revenue(log_odds, percent), percent) for percent in PERCENTS
            )[1]
        )


def test_higher_willingness_to_pay_raises_recommended_price(spark, tmp_path):
    prices_df = pricing_recommendations(
        spark, write_tables(tmp_path, price_quotes=list(generate_quotes()))
    )
    low_wtp_price, high_wtp_price = (
        row.recommended_price for row in prices_df.orderBy("customer_id").collect()
    )
    assert 70 < low_wtp_price < 90 and low_wtp_price + 10 < high_wtp_price < 110


def test_each_priced_pair_gets_one_recommendation_with_at_least_list_price_revenue(
    spark, data_dir
):
    recommendations = pricing_recommendations(spark, data_dir).collect()
    pairs = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT customer_id, product_id FROM price_quotes q LEFT JOIN raw_products p USING (product_id) "
        "WHERE customer_id IS NOT NULL AND (q.list_price > 0 OR p.list_price > 0)"
    )
    assert sorted(row[:2] for row in recommendations) == sorted(pairs.fetchall())
    for row in recommendations:
        assert row.percent_of_list in PERCENTS
        assert (
            row.percent_of_list * row.wtp_score >= 100 * row.wtp_score_at_list - 0.001
        )


def test_rare_category_and_price_far_above_list_affect_score(spark, store):
    training_df = spark.range(3005).selectExpr(
        "IF(id < 3000, concat('type', id % 30), 'rare') AS product_type",
        "20 + id % 299 AS quoted_price",
        "id >= 3000 OR quoted_price < pmod(hash(id), 400) AS accepted",
    )
    constants = {
        "customer_id": 1,
        "customer_tier": "gold",
        "channel": "online",
        "list_price": 100,
        "quantity": 1,
    }
    constants = {name: lit(value) for name, value in constants.items()}
    willingness.train(store, training_df.withColumns(constants))
    offers = [("rare", 200), ("unseen", 200), ("unseen", 300), ("unseen", 1000)]
    offers = create_local_df(
        spark, offers, "product_type string, quoted_price int"
    ).withColumns(constants)
    scored = (
        willingness.with_log_odds(store, offers)
        .orderBy("product_type", "quoted_price")
        .collect()
    )
    assert all(
        higher.log_odds > lower.log_odds + 0.2 for higher, lower in pairwise(scored)
    )


def test_price_range_is_configurable_and_clamped_prices_are_flagged(spark, tmp_path):
    prices_df = pricing_recommendations(
        spark, write_tables(tmp_path, price_quotes=list(generate_quotes())), 88, 300
    )
    low_wtp, high_wtp = prices_df.orderBy("customer_id").collect()
    assert (low_wtp.percent_of_list, low_wtp.held_by_range) == (88, True)
    assert high_wtp.percent_of_list > 88 and not high_wtp.held_by_range


def test_only_known_cost_raises_price_and_negative_margin_is_reported(spark, tmp_path):
    quotes = [
        quote | {"product_id": quote["quote_id"] // 2 % 4}
        for quote in generate_quotes()
    ]
    costs = [
        {"product_id": product, "unit_cost": Decimal(cost)}
        for product, cost in ((1, 0), (2, 70), (3, 140))
    ]
    input_dir = write_tables(tmp_path, price_quotes=quotes, product_costs=costs)
    prices_df = products.margin_price_recommendations(spark, input_dir)
    null_cost, zero_cost, high_cost, unprofitable = (
        prices_df.filter("customer_id = 0").orderBy("product_id").collect()
    )
    assert (
        null_cost.expected_margin is None
        and null_cost.recommended_price == zero_cost.recommended_price
    )
    assert zero_cost.recommended_price + 5 < high_cost.recommended_price < 100
    assert high_cost.expected_margin == pytest.approx(
        float(high_cost.recommended_price - 70) * high_cost.wtp_score, abs=1e-4
    )
    assert (unprofitable.percent_of_list, unprofitable.held_by_range) == (
        125,
        True,
    ) and unprofitable.expected_margin < 0


def test_expected_margin_is_at_least_margin_at_list_price(spark, data_dir):
    for row in (
        products.margin_price_recommendations(spark, data_dir)
        .dropna(subset="unit_cost")
        .collect()
    ):
        cost_pct = float(100 * row.unit_cost / row.list_price)
        tolerance = 1e-6 * (125 + abs(cost_pct))
        assert (row.percent_of_list - cost_pct) * row.wtp_score >= (
            100 - cost_pct
        ) * row.wtp_score_at_list - tolerance
