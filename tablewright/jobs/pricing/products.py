"""Jobs that publish scores for new quotes and price recommendations."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from tablewright.errors import DeclarationError
from tablewright.frames import conform_to_schema
from tablewright.functions.numbers import share
from tablewright.functions.time import timestamp_literal
from tablewright.jobs.pricing import willingness
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.operators.joins import enrich
from tablewright.plans.publish import full_refresh
from tablewright.quality import audits
from tablewright.sources.store import Store

# Default bounds on the prices that sales may offer, as a percentage of list price.
LOWEST_PERCENT, HIGHEST_PERCENT = 70, 125

_PRICE_SCHEMA = (
    "customer_id bigint, product_id bigint, quantity int, list_price decimal(18,2), percent_of_list int, "
    "recommended_price decimal(19,2), wtp_score double, wtp_score_at_list double, held_by_range boolean"
)


def _add_quote_features(raw: RawTables, quotes: DataFrame) -> DataFrame:
    return willingness.with_features(quotes, raw.customers(), raw.table("raw_products"))


@job
def publish_quote_scores(raw: RawTables, store: Store, cutoff: datetime) -> DataFrame:
    """Train on quotes before `cutoff`, score later quotes with the stored model, and publish `wtp_scores`."""
    quotes = _add_quote_features(raw, raw.table("price_quotes"))
    is_before_cutoff = col("quoted_at") < timestamp_literal(cutoff)
    willingness.train(store, quotes.filter(is_before_cutoff))
    wtp_score = F.round(willingness.sigmoid(col("log_odds")), 6).alias("wtp_score")
    scored_quotes = willingness.with_log_odds(store, quotes.filter(~is_before_cutoff))
    scores = scored_quotes.select("quote_id", "customer_id", "accepted", wtp_score)
    blocking_audits = [
        *audits.grain("quote_id"),
        audits.not_null("wtp_score"),
        audits.accepted_range({"wtp_score": (0, 1)}),
    ]
    return full_refresh(store, "wtp_scores", scores, blocking_audits)


@job
def wtp_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the acceptance probability of each quote from June 2024 onward, training on earlier quotes."""
    return publish_quote_scores(
        RawTables(spark, data_dir),
        create_temp_store(spark, "pricing"),
        datetime(2024, 6, 1),
    )


def log_odds_at_price(
    percent: Column, log_odds_at_list: Column, slope: float
) -> Column:
    """Return the log-odds of acceptance at `percent` of list price, where each point of markup adds `slope`."""
    return log_odds_at_list + slope * willingness.markup(percent)


def optimal_price_percent(
    log_odds_at_list: Column,
    slope: float,
    min_percent: int = LOWEST_PERCENT,
    max_percent: int = HIGHEST_PERCENT,
    cost_percent: Column | float = 0,
) -> Column:
    """Return the integer percent of list price within the bounds that maximizes expected margin (highest on ties)."""

    def score_candidate(percent: Column) -> Column:
        expected_margin = (percent - cost_percent) * willingness.sigmoid(
            log_odds_at_price(percent, log_odds_at_list, slope)
        )
        return struct(expected_margin.alias("earning"), percent.alias("percent"))

    return array_max(
        transform(sequence(lit(min_percent), lit(max_percent)), score_candidate)
    )["percent"]


def _get_quoted_pairs(raw: RawTables) -> DataFrame:
    """Return one offer at list price and mean quantity for each quoted customer-product pair with a list price."""
    pairs = (
        raw.table("price_quotes")
        .dropna(subset="customer_id")
        .groupBy("customer_id", "product_id")
        .agg(
            expr(
                "max_by(list_price, IF(list_price > 0, struct(quoted_at, quote_id), NULL)) AS list_price"
            ),
            expr("int(round(try_divide(sum(quantity), count(quantity)))) AS quantity"),
        )
    )
    return (
        _add_quote_features(raw, pairs)
        .filter("list_price > 0")
        .withColumn("quoted_price", col("list_price"))
    )


def _add_optimal_prices(
    store: Store,
    offers: DataFrame,
    min_percent: int,
    max_percent: int,
    cost_percent: Column | float = 0,
) -> DataFrame:
    """Add the stored model's optimal allowed price to list-price offers, with acceptance probabilities for both."""
    if not 0 < min_percent <= max_percent:
        raise DeclarationError(
            f"{min_percent}% to {max_percent}% of list is no range of prices"
        )
    slope = willingness.load_weights(store).get("markup", 0.0)
    log_odds = col("log_odds")
    percent = col("percent_of_list")
    return (
        willingness.with_log_odds(store, offers)
        .withColumn(
            "wanted",
            optimal_price_percent(
                log_odds, slope, min_percent - 1, max_percent + 1, cost_percent
            ),
        )
        .withColumn(
            "percent_of_list",
            least(greatest("wanted", lit(min_percent)), lit(max_percent)),
        )
        .withColumn("held_by_range", col("wanted") != percent)
        .withColumn(
            "recommended_price",
            F.round(col("list_price") * percent * Decimal("0.01"), 2),
        )
        .withColumn(
            "wtp_score",
            F.round(
                willingness.sigmoid(log_odds_at_price(percent, log_odds, slope)), 6
            ),
        )
        .withColumn("wtp_score_at_list", F.round(willingness.sigmoid(log_odds), 6))
    )


def _publish_prices(store: Store, table_name: str, prices: DataFrame) -> DataFrame:
    validity_audit = audits.forall(
        {"priced": "recommended_price > 0", "scored": "wtp_score BETWEEN 0 AND 1"}
    )
    return full_refresh(
        store,
        table_name,
        prices,
        [*audits.grain("customer_id", "product_id"), validity_audit],
    )


def _create_trained_model_store(raw: RawTables) -> Store:
    """Create a temporary store containing a model trained on all quotes with a known outcome."""
    store = create_temp_store(raw.spark, "pricing")
    willingness.train(store, _add_quote_features(raw, raw.table("price_quotes")))
    return store


@job
def publish_recommendations(
    raw: RawTables,
    store: Store,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
) -> DataFrame:
    """Publish the price that maximizes expected revenue per unit for each customer and product, using the stored model.

    Covers every pair that has been quoted and has a list price, at its mean quantity. Prices are clamped to the
    given percentages of list price; `held_by_range` flags pairs whose optimal price is outside that range.
    """
    priced_pairs = _add_optimal_prices(
        store, _get_quoted_pairs(raw), lowest_percent, highest_percent
    )
    return _publish_prices(
        store, "recommended_prices", conform_to_schema(priced_pairs, _PRICE_SCHEMA)
    )


@job
def publish_margin_prices(
    raw: RawTables,
    store: Store,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
) -> DataFrame:
    """Publish `margin_prices`: the price that maximizes expected margin for each customer and product.

    `expected_margin` is per unit offered, and is negative when no allowed price covers the cost. If a product's
    cost is unknown, its margin is null and it gets the same price as in `publish_recommendations`.
    """
    pairs_with_cost = enrich(
        _get_quoted_pairs(raw), raw.table("product_costs"), "product_id"
    )
    cost_percent = zeroifnull(100 * share("unit_cost", "list_price"))
    priced_pairs = _add_optimal_prices(
        store, pairs_with_cost, lowest_percent, highest_percent, cost_percent
    )
    priced_pairs = priced_pairs.withColumn(
        "expected_margin", expr("round((recommended_price - unit_cost) * wtp_score, 4)")
    )
    prices = conform_to_schema(
        priced_pairs,
        f"{_PRICE_SCHEMA}, unit_cost decimal(18,2), expected_margin double",
    )
    return _publish_prices(store, "margin_prices", prices)


@job
def pricing_recommendations(
    spark: SparkSession,
    data_dir: str,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
) -> DataFrame:
    """Recommend a price per customer and product, using a model trained on all quotes with a known outcome."""
    raw = RawTables(spark, data_dir)
    return publish_recommendations(
        raw, _create_trained_model_store(raw), lowest_percent, highest_percent
    )


@job
def margin_price_recommendations(
    spark: SparkSession,
    data_dir: str,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
) -> DataFrame:
    """Recommend the price that maximizes expected margin per customer and product; see `publish_margin_prices`."""
    raw = RawTables(spark, data_dir)
    return publish_margin_prices(
        raw, _create_trained_model_store(raw), lowest_percent, highest_percent
    )
