"""Find benchmark items inside documents, even when some of their words were substituted, inserted or deleted.

Edit distance is measured in the words of `split_normalized_words`, and `leak_index` implements the search. A small
enough benchmark is broadcast and indexed once per worker, so documents are searched without a shuffle. A larger one is
never collected to the driver: its seeds are joined to the documents' word n-grams, and each document is then searched
only for the candidate items with which it shares enough seeds. Both strategies return the same result, and in neither
does the number of corpus scans grow with the number of items.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.errors import DeclarationError
from tablewright.llm.batches import to_list_array, cache_per_worker
from tablewright.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    rowwise_arrow_udf,
    utf8_bytes,
    row_struct,
)
from tablewright.llm.leak_index import LeakIndex, ItemPieces, MatchTolerance
from tablewright.llm.plain_words import HashedWords
from tablewright.operators.joins import enrich
from tablewright.operators.python_models import make_arrow_udf
from tablewright.session import materialize

MAX_BROADCAST_BYTES = 32 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edit_distance", pa.int32())])
)
_ITEM_OVERHEAD_BYTES = 12


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each input row's `doc_id` and its `matches` (`item_id` and `edit_distance`), closest first.

    `benchmark` has an integer `item_id` and a `text`. Every item with at least one word is searched for, so filter out
    items short enough to match by chance. The benchmark is broadcast if its size is at most `broadcast_bytes`.

    Documents and items whose text is null or has no words never match, and very long texts are searched in full. An
    empty benchmark gives no matches, and empty input returns no rows. Duplicate documents each get a row, duplicate
    items count once, ties are broken by the lower `item_id`, and extra columns are ignored.
    """
    sortable_matches = transform(
        array_distinct("matches"),
        lambda match: struct(match.edit_distance, match.alias("match")),
    )
    matches = array_sort(sortable_matches)["match"].alias("matches")
    return _with_matches(
        docs.select("doc_id", "text"), benchmark, tolerance, broadcast_bytes
    ).select("row.doc_id", matches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no `find_contamination` match, unchanged. A broadcast benchmark needs no shuffle."""
    return (
        _with_matches(docs, benchmark, tolerance, broadcast_bytes)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    broadcast_bytes: int,
) -> DataFrame:
    """Return each input `row` with its `matches`."""
    if broadcast_bytes < 1:
        raise DeclarationError("the bound on a broadcast must be a byte or more")
    items = benchmark.select(
        col("item_id").cast("long"), utf8_bytes("text").alias("item")
    )
    build_index = partial(LeakIndex, tolerance=tolerance, rounds=tolerance.rounds())
    benchmark_bytes = (
        items.agg(F.sum(length("item").cast("long") + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    if benchmark_bytes <= broadcast_bytes:
        columns = [column.combine_chunks() for column in items.toArrow().columns]
        get_index = cache_per_worker(docs.sparkSession, partial(build_index, *columns))
        search_udf = make_arrow_udf(
            lambda texts: pa.array(get_index().search(texts), _MATCHES_TYPE),
            from_arrow_type(_MATCHES_TYPE),
        )
        return docs.select(
            row_struct(), search_udf(utf8_bytes("text")).alias("matches")
        )

    texts = docs.select(*doc_key_columns(), utf8_bytes("text").alias("text"))
    matches = _find_matches_by_join(
        texts,
        items,
        build_index,
        tolerance,
        lots=math.ceil(benchmark_bytes / broadcast_bytes),
    )
    rows = enrich(
        docs.select(row_struct(), *doc_key_columns()),
        materialize(matches),
        DOC_KEY_COLUMNS,
    )
    return rows.select(
        "row",
        coalesce("matches", array().cast(from_arrow_type(_MATCHES_TYPE))).alias(
            "matches"
        ),
    )


def _find_matches_by_join(
    texts: DataFrame,
    items: DataFrame,
    build_index: Callable[..., LeakIndex],
    tolerance: MatchTolerance,
    lots: int,
) -> DataFrame:
    """Return the `matches` of each text that has any. Candidate items are hashed into `lots` buckets, searched separately."""
    items = materialize(
        items.distinct().withColumn("item_no", monotonically_increasing_id())
    )
    seeds = materialize(items.select("item_no", inline(_seeds("item", tolerance))))
    seed_lengths = [row.words for row in seeds.select("words").distinct().collect()]
    ngrams = texts.select(
        *DOC_KEY_COLUMNS,
        explode(array_distinct(_ngram_hashes("text", seed_lengths))).alias("gram"),
    )
    seed_hits = (
        enrich(ngrams, seeds, "gram", how="inner")
        .groupBy(*DOC_KEY_COLUMNS, "item_no", "piece", "kept")
        .count()
    )
    candidates = (
        seed_hits.filter("count >= kept").select(*DOC_KEY_COLUMNS, "item_no").distinct()
    )

    def search_bucket(text: bytes, bucket: list[dict]) -> list[tuple[int, int]]:
        return next(
            build_index(*pa.RecordBatch.from_pylist(bucket).columns).search(
                pa.array([text])
            )
        )

    by_bucket = enrich(candidates, items, "item_no").groupBy(
        *DOC_KEY_COLUMNS, pmod(xxhash64("item_no"), lit(lots))
    )
    joined = enrich(
        texts,
        by_bucket.agg(collect_list(struct("item_id", "item")).alias("lot")),
        DOC_KEY_COLUMNS,
        how="inner",
    )
    match = explode(
        rowwise_arrow_udf(search_bucket, from_arrow_type(_MATCHES_TYPE).simpleString())(
            "text", "lot"
        )
    )
    return (
        joined.select(*DOC_KEY_COLUMNS, match.alias("match"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("match").alias("matches"))
    )


def _seeds(item_col: str, tolerance: MatchTolerance) -> Column:
    """Return an item's seeds as an array of structs.

    Each has an n-gram hash (`gram`), its length (`words`), its `piece`, and the minimum number of that piece's seeds
    that a match must contain (`kept`).
    """

    def compute_seeds(texts: pa.Array) -> pa.Array:
        pieces = ItemPieces.of(items := HashedWords.of(texts), tolerance)
        ngrams, piece_ids, _ = pieces.seeds(items)
        fields = [
            ngrams.view(np.int64),
            pieces.seed_words[piece_ids],
            piece_ids,
            pieces.seeds_kept[piece_ids],
        ]
        seeds = pa.StructArray.from_arrays(fields, ["gram", "words", "piece", "kept"])
        return to_list_array(
            seeds, pieces.item[piece_ids].searchsorted(np.arange(len(texts) + 1))
        )

    return make_arrow_udf(
        compute_seeds, "array<struct<gram: long, words: long, piece: int, kept: long>>"
    )(item_col)


def _ngram_hashes(text_col: str, lengths: Sequence[int]) -> Column:
    """Hash the word n-grams of each length that start in a text. Those that overrun its end only add candidates."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        words = HashedWords.of(texts)
        ngrams = np.zeros((len(words.hashes), len(lengths)), np.uint64)
        for column, hashes in enumerate(map(words.grams, lengths)):
            ngrams[: len(hashes), column] = hashes
        return to_list_array(ngrams.ravel().view(np.int64), words.bounds * len(lengths))

    return make_arrow_udf(hash_ngrams, "array<long>")(text_col)
