"""Benchmark decontamination tests. The leaks are synthetic text that has been deliberately corrupted."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.frames import create_local_df
from tablewright.llm import leak_index
from tablewright.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tablewright.llm.edit_lsh import hash_family, min_substring_edit_distance
from tablewright.llm.leak_index import LeakIndex, MatchTolerance
from tablewright.llm.plain_words import split_normalized_words
from tablewright.llm.queries import benchmark_contamination, benchmark_decontamination
from tests.llm.corpus import documents, edge_case_records, random_text, sample_texts
from tests.support import bag, physical_plan, rows

CHANGES = ("insert", "delete", "substitute", "any")
LAYOUTS = ("scattered", "even", "run")
PADDING_BY_POSITION = {
    "start": (0, 30),
    "middle": (30, 30),
    "end": (30, 0),
    "alone": (0, 0),
}


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance from `pattern` to any substring of `text`, using standard dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def brute_force_leaks(records, items, tolerance=MatchTolerance()):
    """Find leaks by comparing every document with every benchmark item."""
    pairs = product(
        *(
            [(record_id, text.split()) for record_id, text in side]
            for side in (records, items)
        )
    )
    distances = (
        (doc, item, reference_edit_distance(pattern, words), len(pattern))
        for (doc, words), (item, pattern) in pairs
    )
    return {
        (doc, item, distance)
        for doc, item, distance, size in distances
        if distance <= tolerance.edits(size)
    }


def apply_random_edits(text, num_edits, rng, change="any", layout="scattered"):
    words = text.split()
    start = rng.randrange(len(words) - num_edits + 1)
    positions_by_layout = {
        "scattered": rng.sample(range(len(words)), num_edits),
        "even": [(i * len(words) + start) // num_edits for i in range(num_edits)],
        "run": range(start, start + num_edits),
    }
    for i in sorted(positions_by_layout[layout], reverse=True):
        replacements = {
            "insert": [f"new{i}", words[i]],
            "delete": [],
            "substitute": [f"new{i}"],
        }
        words[i : i + 1] = replacements.get(
            change, rng.choice([*replacements.values()])
        )
    return " ".join(words)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def search_texts(texts, items, tolerance=MatchTolerance()):
    index = LeakIndex(
        pa.array(items.keys()),
        pa.array(items.values(), pa.binary()),
        tolerance,
        tolerance.rounds(),
    )
    return list(index.search(pa.array(texts, pa.binary())))


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_normalizes_words_and_splits_unspaced_scripts_into_characters():
    text = "“Ｓtraße’s” 2+2=4 北京ok\N{ZERO WIDTH SPACE}go😀"
    assert (
        split_normalized_words(text.encode())
        == "strasse s 2 2 4 北 京 ok go 😀".split()
    )


@pytest.mark.parametrize("size", [1, 7, 34, 60])
def test_every_item_word_affects_hash_keys(size):
    symbols = np.random.default_rng(size).integers(1, 2**32, size, np.uint32)
    keys = hash_family(size, 0).keys(
        np.vstack([symbols, np.where(np.eye(size, dtype=bool), ~symbols, symbols)])
    )
    assert (keys[:, 1:] != keys[:, :1]).any(axis=0).all()


@pytest.mark.parametrize("change", CHANGES)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_meets_target_recall_for_each_edit_type_and_position(change, layout):
    rng = random.Random(change + layout)
    items = {
        length: random_text(length, length) for length in (*range(1, 64), 90, 150, 400)
    }
    cases = list(product(PADDING_BY_POSITION, items, range(3)))
    leaks = [
        apply_random_edits(items[length], length // 5, rng, change, layout)
        for _, length, _ in cases
    ]
    texts = [
        f"{random_text(PADDING_BY_POSITION[position][0], -i)} {leak} {random_text(PADDING_BY_POSITION[position][1], i / 2)}"
        for i, ((position, _, _), leak) in enumerate(zip(cases, leaks, strict=True))
    ]
    hit_counts = Counter(
        position
        for (position, length, _), hits in zip(cases, search_texts(texts, items))
        if length in dict(hits)
    )
    assert all(
        hit_counts[position] >= 0.99 * 3 * len(items)
        for position in PADDING_BY_POSITION
    )


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(st.text("abc", max_size=60).map(" ".join), max_size=4),
    st.lists(
        st.text("abc", min_size=1, max_size=16).map(" ".join), min_size=1, max_size=4
    ),
    st.sampled_from([0, 20, 40]),
)
def test_seed_filter_misses_no_leaks_in_repetitive_texts(texts, items, percent):
    tolerance = MatchTolerance(percent)
    actual = search_texts(texts, dict(enumerate(items)), tolerance)
    expected = brute_force_leaks(
        list(enumerate(texts)), list(enumerate(items)), tolerance
    )
    assert {
        (i, *match) for i, matches in enumerate(actual) for match in matches
    } == expected


def test_small_seed_batches_miss_no_leaks(monkeypatch):
    rng = random.Random(5)
    items = {i: random_text(20 + i, i) for i in range(40)}
    text = " ".join(apply_random_edits(item, 4, rng) for item in items.values())
    monkeypatch.setattr(leak_index, "_HITS_AT_ONCE", 3)
    assert sorted(dict(search_texts([text], items)[0])) == list(items)


def test_queries_match_brute_force_regardless_of_partitioning_and_broadcast_limit(
    spark, tmp_path
):
    items = [
        (length, random_text(length, length))
        for length in (1, 3, 4, 5, 7, 9, 14, 20, 33, 59, 61, 130)
    ]
    rng, records = random.Random(7), []
    for doc_id, (length, item) in enumerate(items * 8):
        leak = apply_random_edits(
            item, min(length, length // 5 + (2 if doc_id % 5 == 0 else 0)), rng
        )
        records.append(
            (
                doc_id,
                f"{random_text(doc_id % 7, -doc_id)} {leak} {random_text(doc_id % 3, doc_id / 2)}",
            )
        )
    docs = documents(spark, records)
    expected = brute_force_leaks(records, items)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")

    assert rows(benchmark_decontamination(spark, str(tmp_path))) == bag(*expected)
    counts = Counter(doc_id for doc_id, *_ in expected)
    report = rows(
        benchmark_contamination(spark, str(tmp_path)),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert report == bag(
        *[(doc_id, doc_id in counts, counts[doc_id]) for doc_id, _ in records]
    )
    for bound in (MAX_BROADCAST_BYTES, 500):
        matches_df = find_contamination(
            docs.repartition(7), benchmark(spark, items), broadcast_bytes=bound
        )
        assert rows(matches_df.selectExpr("doc_id", "inline(matches)")) == bag(
            *expected
        )


@pytest.mark.parametrize(
    "item",
    [
        "Who wrote the novel Pride and Prejudice",
        "下列哪一项是哺乳动物的特征？",
        "Mitochondria",
    ],
)
def test_finds_short_items_and_items_without_spaces(item):
    assert search_texts([f"问题{item}答案", random_text(30, item)], {1: item}) == [
        [(1, 0)],
        [],
    ]


@pytest.mark.parametrize("bound", [MAX_BROADCAST_BYTES, 300])
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, bound):
    question = random_text(12, "quiz")
    items = [
        (1, None),
        (2, ""),
        (3, random_text(7, "other")),
        (4, random_text(30, "one")),
        (4, random_text(30, "one")),
        (5, question),
    ]
    items = benchmark(
        spark,
        [*items, (0, f"{question} more"), (None, random_text(20, "twice")), (6, "?!")],
    )
    docs = documents(
        spark,
        [*edge_case_records(), (9, "“" + question.upper().replace(" ", ",\n") + "”")],
    )
    actual = (
        find_contamination(docs, items, broadcast_bytes=bound)
        .filter("size(matches) > 0")
        .collect()
    )
    expected = [
        (5, (4, 0)),
        (2**62, (4, 0)),
        (9, (5, 0), (0, 1)),
        (4, (None, 0)),
        (4, (None, 0)),
        (None, (None, 0)),
    ]
    assert bag(*[(doc_id, *matches) for doc_id, matches in actual]) == bag(
        *expected, (5, (3, 0))
    )

    assert rows(drop_contaminated(docs, items, broadcast_bytes=bound), "doc_id") == bag(
        (1,), (2,), (3,), (-7,)
    )
    assert (
        drop_contaminated(docs, items.limit(0), broadcast_bytes=bound).count()
        == docs.count()
    )
    assert (
        drop_contaminated(docs, items.limit(2), broadcast_bytes=1).count()
        == docs.count()
    )
    assert drop_contaminated(docs.limit(0), items, broadcast_bytes=bound).count() == 0


def test_ten_thousand_items_require_one_scan_and_no_shuffle(spark):
    items = [(i, random_text(20, f"item {i}")) for i in range(10_000)]
    docs = documents(
        spark,
        [
            (i, f"{random_text(30, -i)} {items[i * 99][1] if i % 2 else ''}")
            for i in range(100)
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert physical_plan(clean_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in physical_plan(clean_df)
    assert rows(clean_df, "doc_id") == bag(*((i,) for i in range(0, 100, 2)))


def test_flags_all_verbatim_leaks_in_sample_corpus(spark, sample_tables):
    items = [
        " ".join(item.split())
        for item in pq.read_table(f"{sample_tables}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    texts = {
        doc_id: " ".join(text.split()) for doc_id, text in sample_texts(sample_tables)
    }
    verbatim = {
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    }
    flagged = set(
        rows(
            benchmark_contamination(spark, sample_tables).filter("contaminated"),
            "doc_id",
        )
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)
