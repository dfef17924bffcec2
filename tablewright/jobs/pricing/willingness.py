"""Willingness-to-pay model: the probability that a customer accepts a price.

A logistic regression models acceptance from the price relative to list and the quantity. Its residuals are used
to fit an effect for each level of each categorical feature and then for each customer, shrunk towards zero when
there are few quotes. All parameters are stored as tables, so scoring only requires joins and a sum.
"""

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    lit,
    ln,
    rint,
    signum,
    when,
    zeroifnull,
)

from tablewright.frames import create_local_df
from tablewright.functions.expressions import named
from tablewright.functions.numbers import total
from tablewright.functions.text import ascii_lower, clean_text
from tablewright.operators.joins import enrich
from tablewright.session import materialize
from tablewright.sources.store import Build, Store

WEIGHTS_TABLE = "wtp_weights"

CATEGORICAL_FEATURES = ("product_type", "customer_tier", "channel")
EFFECT_TABLES = {
    name: f"wtp_effects_by_{name}" for name in (*CATEGORICAL_FEATURES, "customer_id")
}

# L2 regularization strengths, which shrink weights and effects towards zero when there are few quotes.
# Both were tuned by training on data up to April and validating on May.
WEIGHT_PRIOR = 40.0
EFFECT_PRIOR = 2.0

# Round weights to four decimals, far coarser than the floating-point error from summation order, so a rerun
# stores the same model.
_DECIMALS = 4


def markup(percent_of_list: Column) -> Column:
    """Return the markup over list price as a whole percentage, log-scaled beyond 100 in either direction.

    Log scaling keeps extreme prices distinguishable while preventing a mistyped price from dominating the fit.
    """
    raw_markup = percent_of_list - 100
    return rint(
        when(F.abs(raw_markup) <= 100, raw_markup).otherwise(
            signum(raw_markup) * 100 * (1 + ln(F.abs(raw_markup) / 100))
        )
    )


def _numeric_features() -> dict[str, Column]:
    """Return the numeric feature expressions. Each has low cardinality, so quotes aggregate into far fewer groups."""
    percent_of_list = expr(
        "IF(list_price > 0, 100 * double(quoted_price) / list_price, 100)"
    )
    return {
        "markup": markup(percent_of_list),
        "no_list_price": expr("IF(list_price > 0, 0, 1)"),
        "quantity_doublings": expr("rint(log2(greatest(quantity, 1)))"),
        "no_quantity": expr("IF(quantity IS NULL, 1, 0)"),
    }


def with_features(
    quotes: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the categorical features to each quote, falling back to the catalogue list price if the quote has none."""
    product_type, customer_tier, channel = (
        ascii_lower(clean_text(name)).alias(name) for name in CATEGORICAL_FEATURES
    )
    catalogue = products.select(
        "product_id", product_type, col("list_price").alias("catalogue_price")
    )
    quotes = enrich(quotes, catalogue, "product_id")
    quotes = enrich(
        quotes, customers.select("customer_id", customer_tier, channel), "customer_id"
    )
    list_price = expr("IF(list_price > 0, list_price, catalogue_price)")
    return quotes.withColumn("list_price", list_price).drop("catalogue_price")


def train(store: Store, quotes: DataFrame) -> None:
    """Train on quotes with a known outcome, and publish the weights and all effects in a single commit.

    Quotes are pre-aggregated into counts per feature combination in one pass, so the iterative fits only scan
    those groups. The weights are refitted once the categorical effects are known.
    """
    features, effect_builds = _numeric_features(), {}
    labeled_quotes = materialize(
        quotes.dropna(subset="accepted").select(
            "accepted", *EFFECT_TABLES, *named(features)
        )
    )
    quote_counts = materialize(
        labeled_quotes.groupBy("accepted", *CATEGORICAL_FEATURES, *features).agg(
            count("*").alias("quotes")
        )
    )
    weights = _fit_weights(_with_effects(store, quote_counts, effect_builds))
    for category in CATEGORICAL_FEATURES:
        effect_builds[category] = _fit_effects(
            store, _with_effects(store, quote_counts, effect_builds), category, weights
        )
    weights = _fit_weights(
        materialize(_with_effects(store, quote_counts, effect_builds))
    )
    ungrouped_quotes = _with_effects(
        store, labeled_quotes.withColumn("quotes", lit(1)), effect_builds
    )
    effect_builds["customer_id"] = _fit_effects(
        store, ungrouped_quotes, "customer_id", weights
    )

    weights_build = store.write(
        WEIGHTS_TABLE,
        create_local_df(store.spark, weights.items(), "term string, weight double"),
    )
    store.commit(
        {
            WEIGHTS_TABLE: weights_build,
            **{EFFECT_TABLES[name]: build for name, build in effect_builds.items()},
        }
    )


def load_weights(store: Store) -> dict[str, float]:
    """Load the published intercept and the weight of each numeric feature."""
    return dict(sorted(store.read(WEIGHTS_TABLE).collect()))


def with_log_odds(store: Store, quotes: DataFrame) -> DataFrame:
    """Add the stored model's `log_odds` of acceptance. Scoring never reads the `accepted` label."""
    effect_builds = {name: store[table] for name, table in EFFECT_TABLES.items()}
    features_df = _with_effects(store, quotes, effect_builds).withColumns(
        _numeric_features()
    )
    return features_df.select(
        *quotes.columns, _log_odds(load_weights(store)).alias("log_odds")
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability using the logistic function."""
    return 1 / (1 + exp(-log_odds))


def _fit_weights(quote_counts: DataFrame) -> dict[str, float]:
    accepted_count, declined_count = quote_counts.agg(
        total("IF(accepted, quotes, 0)"), total("IF(accepted, 0, quotes)")
    ).first()
    if not accepted_count or not declined_count:
        return {
            "intercept": round(
                math.log((accepted_count + 1) / (declined_count + 1)), _DECIMALS
            )
        }

    feature_names = list(_numeric_features())
    features = array_to_vector(array(*feature_names)).alias("features")
    training_df = quote_counts.select(
        features, col("accepted").cast("double").alias("label"), "quotes", "effects"
    )
    reg_param = WEIGHT_PRIOR / (accepted_count + declined_count)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="quotes", offsetCol="effects", regParam=reg_param
    )
    model = regression.fit(training_df)
    coefficients = zip(
        ["intercept", *feature_names],
        [model.intercept, *model.coefficients],
        strict=True,
    )
    return {term: round(float(weight), _DECIMALS) for term, weight in coefficients}


def _fit_effects(
    store: Store, quote_counts: DataFrame, group_col: str, weights: Mapping[str, float]
) -> Build:
    """Fit an effect per `group_col` value with one regularized Newton step. Decimal sums are order-independent."""
    probability = sigmoid(_log_odds(weights))
    residual = col("quotes") * (col("accepted").cast("double") - probability).cast(
        "decimal(8,6)"
    )
    fisher_information = col("quotes") * (probability * (1 - probability)).cast(
        "decimal(8,6)"
    )
    effect = F.round(
        F.sum(residual) / (F.sum(fisher_information) + EFFECT_PRIOR), _DECIMALS
    )
    return store.write(
        EFFECT_TABLES[group_col],
        quote_counts.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(effect.alias("effect")),
    )


def _with_effects(
    store: Store, df: DataFrame, effect_builds: Mapping[str, Build]
) -> DataFrame:
    """Add an `effects` column with the sum of each row's effects. Null or unseen values contribute zero."""
    df = df.withColumn("effects", lit(0.0))
    for join_key, build in effect_builds.items():
        df = enrich(df, store.read(build), join_key)
        df = df.withColumn("effects", col("effects") + zeroifnull("effect")).drop(
            "effect"
        )
    return df


def _log_odds(weights: Mapping[str, float]) -> Column:
    weighted_terms = (
        col(term) * weight for term, weight in weights.items() if term != "intercept"
    )
    return sum(weighted_terms, col("effects") + weights["intercept"])
