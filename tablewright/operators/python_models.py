"""Models written in Python, for logic that is awkward in SQL."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, lead, lit, row_number
from pyspark.sql.types import DataType

import tablewright
from tablewright.frames import Schema

Batches = Iterator[pa.RecordBatch]
ArrowModel = Callable[[Batches], Batches]

GROUP_START = "_group_start"
GROUP_END = "_group_end"

# Pickle the library's code by value with each task, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(tablewright)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create a UDF that calls `func` with one Arrow array per argument. Other columns stay in the JVM."""

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(on_batch, return_type)


def apply_arrow_model(df: DataFrame, model: ArrowModel, schema: Schema) -> DataFrame:
    """Stream each partition through `model` as Arrow batches, which keep nullable integers exact."""
    return df.mapInArrow(model, schema)


def ordered_model(
    df: DataFrame,
    model: ArrowModel,
    schema: Schema,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Stream complete groups, each sorted by ascending `order_by`, through `model` as Arrow batches.

    Two appended columns, `GROUP_START` and `GROUP_END`, flag each group's first and last row.
    A group may span batches, so it never has to fit in memory. `schema` is the output schema.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    boundary_flags = {
        GROUP_START: row_number().over(window) == 1,
        GROUP_END: lead(lit(True)).over(window).isNull(),
    }
    return apply_arrow_model(
        df.withColumns(boundary_flags).sortWithinPartitions(*group_by, *order_by),
        model,
        schema,
    )


def append_arrays(
    batch: pa.RecordBatch, arrays: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    """Return the batch with `arrays` appended as new columns. Intended for use inside a model."""
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *arrays.values()], [*batch.schema.names, *arrays]
    )
