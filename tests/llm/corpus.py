"""Small test corpora. All text is synthetic."""

import random
import string
import time
import tracemalloc
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tablewright.frames import create_local_df
from tablewright.session import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "variant",
    "host",
    "kept",
    "size",
    "rank",
    "spans",
    "matches",
    "root",
    "_slice",
    "a.b",
)


def random_text(num_words: int, seed: object) -> str:
    """Generate random words. Texts with different seeds have no word sequences in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Materialize `(doc_id, text)` or `(doc_id, text, source)` records, adding columns with conflicting names."""
    df = create_local_df(
        spark,
        [(*record, "web")[:3] for record in records],
        "doc_id long, text string, source string",
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return materialize(
        df.withColumns(
            {**extra_columns, "tags": create_map(lit("a"), lit(1))}
        ).coalesce(3)
    )


def edge_case_records() -> list[tuple]:
    """Return records with nulls in each column, empty and very long texts, duplicate rows and IDs, and unusual whitespace."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n\v\f\r", None),
        (4, random_text(70, "twice"), "web"),
        (4, random_text(70, "twice"), "web"),
        (5, random_text(60, "one"), "books"),
        (5, random_text(60, "other"), "books"),
        (None, random_text(70, "twice") + " " + random_text(30, "nameless"), None),
        (
            -7,
            "Ünïcödé\N{NO-BREAK SPACE}stays \N{GRINNING FACE} A\x00b\x1c\r\n"
            + random_text(25, "wide"),
            "Émigré",
        ),
        (2**62, random_text(40_000, "long") + "\n" + random_text(60, "one"), "books"),
    ]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sample_texts(data_dir: str) -> list[tuple[int, str]]:
    """Read the sample documents as `(doc_id, text)` tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def peak_memory_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory allocated by Python while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def cpu_seconds(func: Callable[[], object]) -> float:
    start_time = time.process_time()
    func()
    return time.process_time() - start_time


def assert_scales_linearly(
    scan: Callable[[str], object], make_text: Callable[[int], str]
) -> None:
    """Assert that 8x the input takes under 20x the CPU time and peak memory stays within a multiple of the input size."""
    short_text = make_text(5_000)
    long_text = make_text(40_000)
    assert peak_memory_bytes(lambda: scan(short_text)) < 300 * len(short_text)
    assert (
        cpu_seconds(lambda: scan(long_text))
        < 20 * cpu_seconds(lambda: scan(short_text)) + 0.1
    )
