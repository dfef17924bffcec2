"""Discover foreign keys from data: columns whose values are contained in another column, allowing for a few orphans.

Joining every pair of columns would scan the data once per pair. Instead, an inverted index maps each value to the
columns that contain it. Values found in the same set of columns are aggregated together, and column pairs are built
only from those totals. Each table is scanned once, and partial aggregation reduces a frequent value to one row per task.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructField

from tablewright.errors import DeclarationError
from tablewright.frames import create_empty_df, quoted, union_all
from tablewright.functions.expressions import explode_records, named
from tablewright.functions.keys import compact_bytes
from tablewright.functions.numbers import share
from tablewright.operators.staging import latest

# Columns are only compared within the same type family. Integer types of all widths form one family.
KEY_TYPES = (IntegralType, StringType)


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame],
    min_share: float = 1.0,
    families: tuple[type[DataType], ...] = KEY_TYPES,
) -> DataFrame:
    """Return each (child, parent) column pair where at least `min_share` of non-null child rows match the parent.

    A pair is identified by `child_table`, `child_column`, `parent_table` and `parent_column`; both columns may be in
    the same table. It includes exact row counts (`child_rows`, `matched_rows`, `parent_rows`), distinct counts
    (`child_values`, `parent_values`, `shared_values`) and `is_contained`, which is true if there are no orphans.
    Column names do not affect matching, strings are compared byte for byte, and the parent need not be unique.
    """
    if not (tables and 0 < min_share <= 1):
        raise DeclarationError(
            "a search for foreign keys needs a table, and a share above 0 and at most 1"
        )
    columns = [
        (table, field)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, families)
    ]
    unpivoted_df = _unpivot_values(tables, columns, families)
    value_counts = unpivoted_df.groupBy("family", "number", "bytes", "child").agg(
        count("*").alias("rows")
    )
    inverted_index = value_counts.groupBy("family", "number", "bytes")
    inverted_index = inverted_index.agg(
        sort_array(collect_list(struct("child", "rows"))).alias("holders")
    )
    column_groups = inverted_index.select(
        col("holders.child").alias("holders"), inline("holders")
    ).groupBy("holders", "child")
    column_groups = column_groups.agg(
        F.sum("rows").alias("rows"), count("*").alias("values")
    )
    pairs = column_groups.withColumn("parent", explode("holders")).groupBy(
        "child", "parent"
    )
    pairs = pairs.agg(
        F.sum("rows").alias("matched_rows"), F.sum("values").alias("shared_values")
    )

    # Read each column's totals from the row that pairs it with itself.
    for side in ("child", "parent"):
        source_columns = {
            f"{side}_rows": "matched_rows",
            f"{side}_values": "shared_values",
        }
        total_exprs = {
            name: F.max(F.expr(f"IF(child = parent, {source}, 0)"))
            for name, source in source_columns.items()
        }
        pairs = pairs.withColumns(
            {
                name: expr.over(Window.partitionBy(side))
                for name, expr in total_exprs.items()
            }
        )
    numerator, denominator = Fraction(str(min_share)).as_integer_ratio()
    inclusions = pairs.filter(
        f"child != parent AND {denominator}BD * matched_rows >= {numerator}BD * child_rows"
    )

    labels = {
        "table": [table for table, _ in columns],
        "column": [field.name for _, field in columns],
    }
    label_exprs = {
        f"{side}_{kind}": get(lit(values).cast("array<string>"), side)
        for side in ("child", "parent")
        for kind, values in labels.items()
    }
    count_columns = [
        "child_rows",
        "matched_rows",
        "parent_rows",
        "child_values",
        "parent_values",
        "shared_values",
    ]
    return inclusions.select(
        *named(label_exprs),
        *count_columns,
        F.expr("matched_rows = child_rows AS is_contained"),
    )


def infer_foreign_keys(
    inclusions: DataFrame, keys: Mapping[str, str], min_coverage: float = 0.05
) -> DataFrame:
    """Pick each column's most likely parent table from `find_inclusion_dependencies`, given the tables' `keys`.

    Small integers, such as quantities, are contained in any sequential key that starts at 1. A real foreign key also
    covers a fair share of its parent's values, so the key with the highest `coverage` is chosen, provided that it is
    at least `min_coverage`.
    """
    is_key = struct("parent_table", "parent_column").isin(
        [struct(*map(lit, key)) for key in keys.items()]
    )
    references = inclusions.filter(is_key).withColumn(
        "coverage", share("shared_values", "parent_values")
    )
    candidates = references.filter(col("coverage") >= min_coverage)
    return latest(
        candidates,
        ["child_table", "child_column"],
        ["coverage", "matched_rows", "parent_table"],
    )


def _unpivot_values(
    tables: Mapping[str, DataFrame],
    columns: list[tuple[str, StructField]],
    families: tuple[type[DataType], ...],
) -> DataFrame:
    """Return one row per non-null value, as `number` or `bytes`, with its type `family` and column index (`child`)."""
    records_by_table = {table: [] for table in tables}
    for column_index, (table, field) in enumerate(columns):
        value = col(quoted(field.name))
        is_integral = isinstance(field.dataType, IntegralType)
        record = {
            "family": lit(
                [isinstance(field.dataType, family) for family in families].index(True)
            ),
            "number": (value if is_integral else lit(None)).cast("long"),
            "bytes": (
                lit(None).cast("binary")
                if is_integral
                else compact_bytes(value.cast("string"))
            ),
            "child": lit(column_index),
        }
        records_by_table[table].append(record)
    spark = next(iter(tables.values())).sparkSession
    empty_df = create_empty_df(
        spark, "family int, number long, bytes binary, child int"
    )
    unpivoted_df = union_all(
        [
            empty_df,
            *(
                tables[table].select(explode_records(records))
                for table, records in records_by_table.items()
                if records
            ),
        ]
    )
    return unpivoted_df.filter("number IS NOT NULL OR bytes IS NOT NULL")
