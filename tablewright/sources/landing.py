"""Ingest raw CSV files, validating each line so that a malformed line never fails the job.

The input has one row per line: `file_name`, `line_no` (the header is line 1) and `line_text`. Lines are
parsed independently on any partition, so a very large file is distributed across tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    split,
    when,
)

from tablewright.frames import Schema, as_schema
from tablewright.functions.expressions import any_of, classify
from tablewright.functions.text import strict_cast
from tablewright.operators.joins import with_match_flag, filter_by_existence
from tablewright.session import materialize
from tablewright.sources.csv_fields import split_fields, unquote_field
from tablewright.sources.store import Store


@dataclass(frozen=True)
class FileLayout:
    """A file's expected schema, its required columns, and regex patterns that further constrain column values."""

    schema: Schema
    required: tuple[str, ...] = ()
    patterns: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return as_schema(self.schema).names


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as one row per line, with `file_name`, `line_no` and `line_text`.

    Large files are read in splits. Lines are numbered within each split, then offset by the line count
    of the preceding splits.
    """
    split_keys = ["file_name", "_split"]
    lines_df = spark.read.text(str(path)).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _id",
        "value",
    )
    lines_df = materialize(lines_df)
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.max("_id").alias("_last_id"), count("*").alias("_lines")
    )
    last_line_no = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_split")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - col("_last_id")).alias("_offset")
    )
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "file_name", "_id + _offset AS line_no", "value AS line_text"
    )


def check_headers(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Validate each file's header before loading, returning its `verdict`, `missing_columns` and `data_lines`.

    The verdict is `broken` if an expected column is missing, `match` if the header is exactly the expected
    column list, `extended` if it only adds trailing columns, and `reordered` otherwise.
    """
    columns = layout.columns
    files_df = lines_df.groupBy("file_name").agg(
        F.max(when(col("line_no") == 1, col("line_text"))).alias("header"),
        count_if(col("line_no") > 1).alias("data_lines"),
    )
    expected = lit(columns)
    actual = coalesce(split("header", ","), array().cast("array<string>"))
    missing = array_except(expected, actual)
    header_status = classify(
        [
            ("broken", size(missing) > 0),
            ("match", actual == expected),
            ("extended", F.slice(actual, 1, len(columns)) == expected),
        ],
        default="reordered",
    )
    return files_df.select(
        "file_name",
        header_status.alias("verdict"),
        array_join(missing, ",").alias("missing_columns"),
        "data_lines",
    )


def parse_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse each data line into typed columns. Invalid lines keep their `line_text` and get a `reject_reason`.

    The reason is `header` if the file's header does not exactly match the layout, `shape` if the line does not
    have the expected number of well-formed fields, and `value` if a required field is empty or a field fails
    type or pattern validation.
    """
    schema = as_schema(layout.schema)
    valid_headers_df = lines_df.filter(
        (col("line_no") == 1) & (col("line_text") == ",".join(schema.names))
    )
    data_df = with_match_flag(
        lines_df.filter(col("line_no") > 1), valid_headers_df, "file_name", "_agreed"
    )

    data_df = data_df.withColumn(
        "_fields", when(col("_agreed"), split_fields("line_text", len(schema)))
    )
    data_df = data_df.withColumns(
        {f"_text{i}": unquote_field(get("_fields", i)) for i in range(len(schema))}
    )

    typed_columns = {}
    violations = [col(name).isNull() for name in layout.required]
    for i, column in enumerate(schema):
        typed_columns[column.name] = strict_cast(
            f"_text{i}", column.dataType, layout.patterns.get(column.name)
        )
        violations.append(col(f"_text{i}").isNotNull() & col(column.name).isNull())
    reject_reason = classify(
        [
            ("header", "NOT _agreed"),
            ("shape", "_fields IS NULL"),
            ("value", any_of(violations)),
        ]
    )

    is_valid = col("reject_reason").isNull()
    return (
        data_df.withColumns(typed_columns)
        .withColumn("reject_reason", reject_reason)
        .select(
            "file_name",
            "line_no",
            *[when(is_valid, col(name)).alias(name) for name in schema.names],
            when(~is_valid, col("line_text")).alias("line_text"),
            "reject_reason",
        )
    )


class LandingTable:
    """A typed, source-aligned table with a quarantine table for rejected lines and a log of ingested files."""

    def __init__(self, store: Store, name: str, layout: FileLayout):
        self.store = store
        self.name = name
        self.layout = layout
        self._quarantine = f"{name}_quarantine"
        self._files = f"{name}_files"

    def land(self, lines_df: DataFrame) -> None:
        """Ingest files not yet loaded. Lines are parsed once, and all three tables are updated atomically."""
        store = self.store
        if self._files in store:
            lines_df = filter_by_existence(
                lines_df, store.read(self._files), "file_name", exists=False
            )
        accepted, rejected = store.write_split(
            self.name, parse_lines(lines_df, self.layout), "reject_reason IS NULL"
        )
        ingested_files = store.write(
            self._files,
            store.read(accepted.plus(rejected)).select("file_name").distinct(),
        )
        appends_by_table = {
            self.name: accepted.select("file_name", "line_no", *self.layout.columns),
            self._quarantine: rejected.select(
                "file_name", "line_no", "line_text", "reject_reason"
            ),
            self._files: ingested_files,
        }
        store.append(appends_by_table)

    def accepted(self) -> DataFrame:
        """Return the accepted, typed rows with their source file name and line number."""
        return self.store.read(self.name)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and reject reason."""
        return self.store.read(self._quarantine)
