"""Pack document tokens into fixed-capacity training sequences, with few splits and little padding.

Each document is split into full-capacity chunks and a remainder. Remainders are distributed across bounded-size pools
with the same length distribution, and `differencing` bin-packs each pool independently. Packing uses only the lengths:
tokens are materialized once and shuffled only if they are selected.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.errors import DeclarationError
from tablewright.llm.arrays import concat_ranges, offsets_from_sizes
from tablewright.llm.batches import (
    iter_block_slices,
    bounds_from_sizes,
    to_binary_array,
    cache_per_worker,
)
from tablewright.llm.differencing import pack_bins, split_to_fit
from tablewright.llm.documents import utf8_bytes
from tablewright.llm.tokens import ENCODE_BATCH_BYTES, CachingEncoder, TokenizerFile
from tablewright.operators.joins import enrich
from tablewright.operators.python_models import Batches, apply_arrow_model
from tablewright.operators.windows import over_ordered, row_number, running_sum
from tablewright.session import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    *,
    capacity: int,
    end_id: int,
    max_padding: float = 0.02,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents, returning one row of `PIECE_COLUMNS` per piece.

    Each document ends with `end_id`, and every token belongs to exactly one piece. `start` is the piece's token offset
    in its document, which has `doc_tokens` tokens in total. `ids` holds the piece's token ids as `TOKEN_ID_DTYPE`
    bytes, and `ids_crc32` is their checksum. Sequence ids are contiguous from 0, as are the token positions given by
    `offset` in each sequence. If a pool's padding would exceed `max_padding`, a few remainders are split to fill gaps.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Duplicate rows are treated
    as separate documents, ties are broken by content, and the result is independent of partitioning. An empty input
    returns no rows, and other columns are ignored.
    """
    if min(capacity, pool_size) < 1 or not 0 <= max_padding < 1:
        raise DeclarationError(
            "packing needs a capacity and pools of one or more, and a share of padding under 1"
        )
    tokenize = partial(
        _tokenize_and_split,
        cache_per_worker(docs.sparkSession, partial(CachingEncoder, tokenizer)),
        capacity,
        end_id,
    )
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    chunks = apply_arrow_model(
        texts,
        tokenize,
        "doc_id long, start long, size long, doc_tokens long, ids binary",
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    chunks = materialize(chunks.withColumn("row", monotonically_increasing_id()))

    assignments = _places(chunks, partial(_pack_pool, capacity, max_padding), pool_size)
    pieces = chunks.join(assignments.filter("is_whole"), "row").select(*PIECE_COLUMNS)
    if assignments.filter("NOT is_whole").isEmpty():
        return pieces
    id_size = TOKEN_ID_DTYPE.itemsize
    splits = chunks.join(materialize(assignments.filter("NOT is_whole")), "row")
    splits = splits.withColumn(
        "ids", expr(f"substring(ids, 1 + {id_size} * skipped, {id_size} * length)")
    )
    splits = splits.withColumns(
        {"start": expr("start + skipped"), "ids_crc32": crc32("ids")}
    )
    return pieces.unionByName(splits.select(*PIECE_COLUMNS))


def build_training_sequences(
    pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into one row per `sequence_id`, with `ids`, `n_tokens` and `piece_offsets`.

    The offsets mark attention boundaries. Ids are padded to `capacity` unless `n_tokens` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated = array_join(col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    padded_bytes = expr(
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity})) * {TOKEN_ID_DTYPE.itemsize}"
    )
    padded = rpad(
        concatenated, padded_bytes, lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    ).alias("ids")
    return sequences.select(
        "sequence_id", padded, "n_tokens", col("pieces.offset").alias("piece_offsets")
    )


def _tokenize_and_split(
    encoder: Callable[[], CachingEncoder], capacity: int, end_id: int, batches: Batches
) -> Batches:
    for block in (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["text"], ENCODE_BATCH_BYTES)
    ):
        encoded = encoder().encode(block["text"])
        n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
            np.cumsum(n_tokens - 1),
            end_id,
        )
        n_chunks = -(-n_tokens // capacity)
        row = np.repeat(np.arange(len(block)), n_chunks)
        start = concat_ranges(n_chunks) * capacity
        size = np.minimum(n_tokens[row] - start, capacity)
        packed = to_binary_array(
            ids.view(np.uint8), bounds_from_sizes(size) * TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": block["doc_id"].take(row),
                "start": start,
                "size": size,
                "doc_tokens": n_tokens[row],
                "ids": packed,
            }
        )


def _places(
    chunks: DataFrame, pack_pool: Callable[[pa.Table], pa.Table], pool_size: int
) -> DataFrame:
    """Assign each `row`, or its parts, to sequences. Pools are filled round-robin by rank, so duplicates don't skew."""
    n_pools = max(math.ceil(chunks.count() / pool_size), 1)
    sizes = chunks.select(
        "size",
        xxhash64("doc_id", "start", "doc_tokens", "ids_crc32").alias("lot"),
        "row",
    )
    ranked = over_ordered(sizes, [], sizes.columns, {"rank": row_number()})
    by_pool = ranked.select(
        "size", "row", "rank", (col("rank") % n_pools).alias("pool")
    ).groupBy("pool")
    schema = "pool long, row long, skipped long, length long, is_whole boolean, window long, offset long"
    assignments = materialize(
        by_pool.applyInArrow(lambda pool: pack_pool(pool), schema)
    )

    bin_counts = materialize(
        assignments.groupBy("pool").agg((F.max("window") + 1).alias("windows"))
    )
    running_totals = over_ordered(
        bin_counts, [], ["pool"], {"through": running_sum("windows")}
    )
    return enrich(assignments, running_totals, "pool").withColumn(
        "sequence_id", expr("through - windows + window")
    )


def _pack_pool(capacity: int, max_padding: float, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by("rank")
    sizes = pool["size"].to_numpy()
    min_bins = sizes.sum() / capacity
    max_bins = max(math.ceil(min_bins), math.floor(min_bins / (1 - max_padding)))
    parts = split_to_fit(sizes, pack_bins(sizes, capacity), max_bins, capacity)
    source, skipped, length, bin_id = (
        values[parts[-1].argsort(kind="stable")] for values in parts
    )
    starts = offsets_from_sizes(length)
    offset = starts - starts[bin_id.searchsorted(bin_id)]
    columns = {
        "skipped": skipped,
        "length": length,
        "is_whole": length == sizes[source],
        "window": bin_id,
    }
    return pa.table(
        {
            "pool": pool["pool"].take(source),
            "row": pool["row"].take(source),
            **columns,
            "offset": offset,
        }
    )
