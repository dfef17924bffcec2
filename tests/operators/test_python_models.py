import pyarrow as pa
import pyarrow.compute as pc

from tablewright.frames import create_local_df
from tablewright.operators.python_models import (
    GROUP_START,
    make_arrow_udf,
    ordered_model,
    append_arrays,
)
from tests.support import bag, rows


def test_arrow_udf_returns_declared_type(spark):
    doubled_df = spark.range(3).withColumn(
        "twice", make_arrow_udf(lambda ids: pc.multiply(ids, 2.0), "double")("id")
    )
    assert doubled_df.dtypes == [("id", "bigint"), ("twice", "double")]
    assert rows(doubled_df) == bag((0, 0.0), (1, 2.0), (2, 4.0))


def test_ordered_model_keeps_groups_contiguous_and_sorted_across_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})

    def accumulate_letters(batches):
        word = ""
        for batch in batches:
            words = [
                word := ("" if row[GROUP_START] else word) + row["letter"]
                for row in batch.to_pylist()
            ]
            yield append_arrays(batch.select(["key"]), {"word": pa.array(words)})

    letters_df = create_local_df(
        spark,
        [(1, "c"), (None, "y"), (1, "a"), (None, "x"), (1, "b")],
        "key int, letter string",
    )
    words_df = ordered_model(
        letters_df, accumulate_letters, "key int, word string", ["key"], ["letter"]
    )
    assert rows(words_df) == bag(
        (1, "a"), (1, "ab"), (1, "abc"), (None, "x"), (None, "xy")
    )
