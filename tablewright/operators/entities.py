"""Entity resolution: use fuzzy matching to group records that refer to the same entity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length

from tablewright.frames import union_all
from tablewright.functions.expressions import Expression, as_column
from tablewright.functions.text import character_ngrams
from tablewright.operators.components import find_connected_components
from tablewright.operators.joins import enrich
from tablewright.operators.similarity import find_similar_pairs
from tablewright.session import run_concurrently, materialize


def with_entity_id(
    df: DataFrame,
    row_id: str,
    texts: Sequence[Expression],
    threshold: float,
    *,
    name: str,
    run_length: int = 3
) -> DataFrame:
    """Add an entity ID column `name` holding the smallest `row_id` in each row's connected component of matches.

    Two rows match if, for any of the `texts`, the Jaccard similarity of their character n-grams (n = `run_length`)
    is at least `threshold`. Texts that are null or shorter than `run_length` never match. The search is exact, so no
    match is missed. `row_id` must be unique and non-null. `df` is scanned several times.
    """
    match_tasks = {
        i: partial(_find_matching_pairs, df, row_id, text, threshold, run_length)
        for i, text in enumerate(texts)
    }
    components = find_connected_components(
        union_all(run_concurrently(df.sparkSession, match_tasks).values())
    )
    return enrich(df, components.toDF(row_id, name), row_id).withColumn(
        name, coalesce(name, row_id)
    )


def _find_matching_pairs(
    df: DataFrame, row_id: str, text: Expression, threshold: float, run_length: int
) -> DataFrame:
    """Pair each row with the smallest ID that has identical text, then fuzzy match only the distinct texts."""
    texts_df = df.select(
        col(row_id).alias("one"), as_column(text).alias("text")
    ).filter(length("text") >= run_length)
    distinct_texts = materialize(
        texts_df.groupBy("text").agg(F.min("one").alias("other"))
    )
    ngram_sets = distinct_texts.select(
        col("other").alias("id"), character_ngrams("text", run_length).alias("tokens")
    )
    similar_pairs = find_similar_pairs(ngram_sets, threshold, spanning=True).drop(
        "similarity"
    )
    return (
        enrich(texts_df, distinct_texts, "text").drop("text").unionByName(similar_pairs)
    )
