"""Strict, parallel loading of very large CSV files with multiline quoted fields.

A task that starts in the middle of such a file cannot tell whether it is inside quotes. However, every quote, escaped
(doubled) ones included, toggles that state, so a line feed ends a record if and only if an even number precede it:

1. Each byte range computes its line count, its quote parity, and how many records end in it if it starts unquoted.
2. A prefix sum over these summaries, one per task, gives the quote state and the counts at the start of each range.
3. Each range joins its lines into records and parses them locally. Only the few records that span a boundary
   are shuffled for reassembly.

Record boundaries are not detected heuristically, so quoted text that resembles a record is never parsed as one.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    raise_error,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tablewright.errors import DeclarationError, InvalidInputError
from tablewright.frames import Schema, as_schema
from tablewright.functions.text import is_full_match
from tablewright.operators.python_models import Batches, apply_arrow_model
from tablewright.session import clone_session
from tablewright.sources.csv_fields import (
    MALFORMED_RECORD_MESSAGE,
    refusing_faults,
    split_fields,
    cast_field,
    unquote_field,
)
from tablewright.sources.files import Folder
from tablewright.sources.store import Build, Store

POSITION_COLUMNS = ("file_name", "record_no", "first_line")

_MAX_RANGE_BYTES = 128 << 20
_RANGE_SUMMARY_SCHEMA = "file string, start long, has_header boolean, lines long, ends_if_outside long, flips boolean"
_FRAGMENT_SCHEMA = (
    "_file string, record_no long, first_line long, _text binary, _whole boolean"
)


class _ParseState(NamedTuple):
    """Parser state at the start of a line. The header counts as a record."""

    in_quotes: bool = False
    lines: int = 0
    records: int = 0


def write_large_csv(
    store: Store,
    name: str,
    path: str,
    schema: Schema,
    *,
    range_bytes: int | None = None,
    longest_record: int = 1 << 28,
) -> Build:
    """Write a UTF-8 CSV file, or a directory of them, as a typed build with `POSITION_COLUMNS` prepended.

    `record_no` numbers a file's records from 1, excluding the header, and `first_line` is the line a record starts on.
    Records end with LF or CRLF. Empty strings are read as null. A mismatched header, an unclosed quote,
    a malformed record or a value that cannot be cast to its type raises `InvalidInputError`.

    Each task reads `range_bytes`, sized by default to keep every core busy. It does not affect the result. Two
    stray quotes far apart look like one huge record, so quotes that enclose complete ranges totalling more than
    `longest_record` bytes are rejected before any task has to hold the record in memory.
    """
    schema = as_schema(schema)
    if conflicts := {column.lower() for column in schema.names} & set(POSITION_COLUMNS):
        raise DeclarationError(
            f"the columns {sorted(conflicts)} of {name} are needed for the position of its records"
        )
    range_bytes = range_bytes or _default_range_bytes(store.spark, path)
    lines_df = _lines(store.spark, path, range_bytes)

    flagged_df = lines_df.select(
        "file",
        "start",
        "flips",
        is_full_match("line", _header_pattern(schema)).alias("is_header"),
    )
    summaries = sorted(
        apply_arrow_model(
            flagged_df, _summarise_ranges, _RANGE_SUMMARY_SCHEMA
        ).collect()
    )
    if not summaries:
        raise InvalidInputError(f"{path} is empty, and lacks the header {schema.names}")
    start_states = {}
    for _, file_summaries in groupby(summaries, key=lambda summary: summary.file):
        start_states.update(_range_start_states(file_summaries, schema, longest_record))

    join_lines = partial(
        _join_lines_into_fragments, store.spark.sparkContext.broadcast(start_states)
    )
    fragments_df = apply_arrow_model(
        lines_df.withColumn("line", col("line").cast("binary")),
        join_lines,
        _FRAGMENT_SCHEMA,
    )
    with refusing_faults(path, name):
        complete, incomplete = store.write_split(
            name, _parse_records(fragments_df.filter("record_no > 0"), schema), "_whole"
        )
        if incomplete.folders:
            complete = complete.plus(
                store.write(
                    name,
                    _parse_records(_reassemble_records(store.read(incomplete)), schema),
                )
            )
    return complete.select(*POSITION_COLUMNS, *schema.names)


def load_large_csv(
    store: Store, name: str, path: str, schema: Schema, **options: int | None
) -> DataFrame:
    """Overwrite a table with the output of `write_large_csv`. Invalid input leaves the existing table unchanged."""
    store.commit({name: write_large_csv(store, name, path, schema, **options)})
    return store.read(name)


def _default_range_bytes(spark: SparkSession, path: str) -> int:
    bytes_per_task = math.ceil(
        Folder(spark, path).size() / max(spark.sparkContext.defaultParallelism, 2)
    )
    return min(max(bytes_per_task, 1), _MAX_RANGE_BYTES)


def _lines(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Read all lines in order, with one byte range per task.

    Spark's default splits depend on cluster size. These are fixed, so both passes agree even if the cluster is resized.
    """
    split_conf = {
        "maxPartitionBytes": range_bytes,
        "openCostInBytes": range_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    session = clone_session(
        spark,
        {f"spark.sql.files.{key}": str(value) for key, value in split_conf.items()},
    )
    return session.read.text(str(path), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS flips""",
        "value AS line",
    )


def _header_pattern(schema: StructType) -> str:
    name_variants = [
        (name, '"' + name.replace('"', '""') + '"') for name in schema.names
    ]
    return (
        ",".join(
            f"(?:{re.escape(unquoted)}|{re.escape(quoted)})"
            for unquoted, quoted in name_variants
        )
        + r"\r?"
    )


def _line_end_quote_states(batch: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, given the quote state at the start of the batch."""
    return (
        np.logical_xor.accumulate(batch["flips"].to_numpy(zero_copy_only=False))
        ^ in_quotes
    )


def _summarise_ranges(batches: Batches) -> Batches:
    first_row = None
    quote_parity = False
    line_count = 0
    record_count = 0
    for batch in batches:
        first_row = first_row or batch.slice(0, 1).to_pylist()[0]
        in_quotes = _line_end_quote_states(batch, quote_parity)
        quote_parity = bool(in_quotes[-1])
        line_count = line_count + len(batch)
        record_count = record_count + np.count_nonzero(~in_quotes)
    if first_row:
        range_info = {
            "file": first_row["file"],
            "start": first_row["start"],
            "has_header": first_row["is_header"],
        }
        yield pa.RecordBatch.from_pylist(
            [
                {
                    **range_info,
                    "lines": line_count,
                    "ends_if_outside": record_count,
                    "flips": quote_parity,
                }
            ]
        )


def _range_start_states(
    summaries: Iterable[Row], schema: StructType, longest_record: int
) -> Iterator[tuple[tuple, tuple]]:
    """Yield the `_ParseState` at the start of each range of one file.

    If a range starts inside quotes, the lines that end a record are those not counted in `ends_if_outside`.
    """
    state, open_quote_offset = _ParseState(), None
    for summary in summaries:
        if not (state.lines or summary.has_header):
            raise InvalidInputError(
                f"the header of {summary.file} is not {schema.names}"
            )
        if (
            open_quote_offset is not None
            and summary.start - open_quote_offset > longest_record
        ):
            raise InvalidInputError(
                f"a quote in record {state.records} of {summary.file} stays open for too long"
            )
        yield (summary.file, summary.start), tuple(state)
        record_count = (
            summary.lines - summary.ends_if_outside
            if state.in_quotes
            else summary.ends_if_outside
        )
        in_quotes = state.in_quotes ^ summary.flips
        state = _ParseState(
            in_quotes, state.lines + summary.lines, state.records + record_count
        )
        open_quote_offset = None if record_count else open_quote_offset or summary.start
    if state.in_quotes:
        raise InvalidInputError(f"a quote in {summary.file} is never closed")


def _join_lines_into_fragments(openings: Broadcast, batches: Batches) -> Batches:
    """Join lines into one fragment per record and batch. `_whole` is false if the record spans a boundary."""
    state = None
    for batch in batches:
        state = state or _ParseState(
            *openings.value[batch["file"][0].as_py(), batch["start"][0].as_py()]
        )
        in_quotes = np.append(
            state.in_quotes, _line_end_quote_states(batch, state.in_quotes)
        )
        offsets = np.union1d(np.flatnonzero(~in_quotes), [0, len(batch)])
        starts = offsets[:-1]
        ends_record = ~in_quotes[offsets[1:]]
        lines = pa.ListArray.from_arrays(offsets.astype(np.int32), batch["line"])
        yield pa.RecordBatch.from_pydict(
            {
                "_file": batch["file"].take(starts),
                "record_no": state.records + np.arange(len(starts)),
                "first_line": state.lines + starts + 1,
                "_text": pc.binary_join(lines, pa.scalar(b"\n", batch["line"].type)),
                "_whole": ends_record & ~in_quotes[starts],
            }
        )
        state = _ParseState(
            not ends_record[-1],
            state.lines + len(batch),
            state.records + int(ends_record.sum()),
        )


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that were split across range or batch boundaries."""
    sorted_fragments = sort_array(collect_list(struct("first_line", "_text")))[
        "_text"
    ].cast("array<string>")
    return fragments_df.groupBy("_file", "record_no").agg(
        F.min("first_line").alias("first_line"),
        array_join(sorted_fragments, "\n").cast("binary").alias("_text"),
        lit(True).alias("_whole"),
    )


def _parse_records(fragments_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse complete records into typed columns. Incomplete fragments keep their file and raw text for reassembly."""
    text = col("_text").cast("string")
    is_complete = col("_whole")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    location = concat(
        lit(" on line "), col("first_line").cast("string"), lit(" of "), "file_name"
    )
    parse_error = raise_error(
        concat(
            lit(f"{MALFORMED_RECORD_MESSAGE}, not {len(schema)} fields of UTF-8 text,"),
            location,
        )
    )
    fields = coalesce(
        when(is_valid_utf8(text), split_fields(record, len(schema))), parse_error
    )

    df = fragments_df.withColumn("file_name", substring_index("_file", "/", -1))
    df = df.withColumn("_fields", when(is_complete, fields))
    df = df.withColumns(
        {f"_field{i}": unquote_field(get("_fields", i)) for i in range(len(schema))}
    )
    typed_cols = [
        cast_field(col(f"_field{i}"), field, location) for i, field in enumerate(schema)
    ]
    fragment_cols = [
        when(~is_complete, col(name)).alias(name) for name in ("_file", "_text")
    ]
    return df.select(*POSITION_COLUMNS, *typed_cols, *fragment_cols, is_complete)
