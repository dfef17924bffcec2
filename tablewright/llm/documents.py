"""Shared helpers for the corpus operators: word counts, document keys and row-wise UDFs.

A word is a run of characters other than ASCII whitespace, matching `bytes.split`.
A null text is treated as empty.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    split_part,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.frames import quoted
from tablewright.operators.python_models import make_arrow_udf
from tablewright.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by `doc_key_columns`.
DOC_KEY_COLUMNS = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1
_ROW_BATCH_SIZE = 256


def doc_key_columns(*extra_cols: Column | str) -> list[Column]:
    """Return the two non-null key columns used to join results back to their documents.

    `doc` is the `doc_id`, with nulls mapped to a value that sorts last. `variant` distinguishes rows that share an id
    but differ in their text or in `extra_cols`.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [
        doc_id.alias("doc"),
        F.hash(utf8_bytes("text"), *extra_cols).alias("variant"),
    ]


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, or empty bytes for null."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def row_struct() -> Column:
    """Pack all columns into a `row` struct so that their names cannot collide with an operator's own columns."""
    return struct("*").alias("row")


def row_hash(df: DataFrame) -> Column:
    """Hash every column that Spark can hash, for use as a deterministic tie-breaker."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*map(quoted, hashable_cols))


def with_place(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return a file-backed DataFrame and a `place` column: a unique, stable row identifier that sorts in row order.

    For a plain Parquet scan, this is the order in which Spark wrote the rows. Scans schedule files by size, so that
    order has to be recovered from the files' part numbers. Any other DataFrame is materialized in its current order.
    """
    if not _is_plain_scan(docs):
        docs = materialize(docs)
    metadata = docs.metadataColumn("_metadata")
    part_number = split_part(metadata.file_name, lit("-"), lit(2)).try_cast("long")
    return docs, struct(
        part_number.alias("number"),
        metadata.file_path.alias("file"),
        metadata.row_index,
    ).alias("place")


def _is_plain_scan(docs: DataFrame) -> bool:
    """Return whether the DataFrame is a Parquet scan with only projections and filters applied."""
    node = docs._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.child()
    try:
        docs.select(docs.metadataColumn("_metadata").row_index)
    except AnalysisException:
        return False
    return node.nodeName() == "LogicalRelation"


def python_values(array: pa.Array) -> Iterator:
    """Yield an Arrow array's values as Python objects, converting in small batches to limit memory use."""
    for start in range(0, len(array), _ROW_BATCH_SIZE):
        yield from array.slice(start, _ROW_BATCH_SIZE).to_pylist()


def rowwise_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each row of a batch. Returned tuples become structs."""
    dtype = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(dtype)
    return make_arrow_udf(
        lambda *arrays: pa.array(map(func, *map(python_values, arrays)), arrow_type),
        dtype,
    )
