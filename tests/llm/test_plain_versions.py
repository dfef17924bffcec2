"""Compare end-to-end queries with pure-Python reference implementations on the sample corpus and edge-case rows."""

import hashlib
import struct
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import count, cycle
from statistics import fmean, variance

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tablewright.llm import line_quality, queries
from tests.llm.corpus import documents, edge_case_records, random_text, split_words
from tests.llm.test_substrings import brute_force
from tests.support import bag, rows


@pytest.fixture(scope="module")
def records(sample_tables):
    """Return the sample corpus, the edge-case rows and a synthetic source that is mostly spam."""
    sample = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pydict()
    spam_records = [
        (-100 - i, "buy now" if i % 5 else random_text(40, i), "spam")
        for i in range(50)
    ]
    return [
        *((doc_id + 100, *rest) for doc_id, *rest in zip(*sample.values())),
        *edge_case_records(),
        *spam_records,
    ]


@pytest.fixture(scope="module")
def folder(spark, records, sample_tables, tmp_path_factory):
    documents(spark, records).write.parquet(
        f"{(path := tmp_path_factory.mktemp('corpus'))}/documents.parquet"
    )
    (path / "labels.parquet").symlink_to(f"{sample_tables}/labels.parquet")
    return str(path)


def spark_xxhash64(long_value, *int_values):
    """Compute Spark's `xxhash64` of a nullable long followed by any number of ints."""
    digest = (
        42
        if long_value is None
        else xxhash.xxh64_intdigest(struct.pack("<q", long_value), 42)
    )
    for value in int_values:
        digest = xxhash.xxh64_intdigest(struct.pack("<i", value), digest)
    return digest - (digest >> 63 << 64)


def group_records(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def test_host_quality_rules_match_reference(spark, records, folder):
    def evaluate_rules(doc_id, text, source):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngram_starts = group_records(
            range(len(words) - 7), lambda start: tuple(words[start : start + 8])
        )
        n_repeat_words = len(
            {
                start + offset
                for starts in ngram_starts.values()
                if starts[1:]
                for start in starts
                for offset in range(8)
            }
        )
        word_chars, n_symbols = len(b"".join(words).decode()), sum(
            char in "#*$%&|<>" for char in text or ""
        )
        n_dup_lines = len(lines) - len(set(lines))
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        failed = (
            base_failed
            or 10 * n_symbols > word_chars
            or 100 * n_dup_lines > 30 * len(lines)
        )
        return (
            source,
            failed,
            (
                doc_id,
                len(words),
                word_chars,
                n_symbols,
                n_dup_lines,
                n_repeat_words,
                base_failed,
            ),
        )

    by_host = group_records(
        (evaluate_rules(*record) for record in records), lambda result: result[0]
    )
    failures_by_host = {
        host: [failed for _, failed, _ in results]
        for host, results in by_host.items()
        if host is not None
    }
    rates = list(map(fmean, failures_by_host.values()))
    sampling_noise = fmean(1 / len(flags) for flags in failures_by_host.values())
    prior_strength = min(
        max(
            (1 - sampling_noise)
            / (variance(rates) / fmean(rates) / (1 - fmean(rates)) - sampling_noise)
            - 1,
            2,
        ),
        1000,
    )
    rejected_hosts = {
        host
        for host, flags in failures_by_host.items()
        if 2 * (sum(flags) + fmean(rates) * prior_strength)
        > len(flags) + prior_strength
    }
    expected = [
        (*row, not row[-1] and host not in rejected_hosts)
        for results in by_host.values()
        for host, _, row in results
    ]
    assert rejected_hosts == {"spam"}
    assert rows(queries.host_quality_rules(spark, folder).drop("host_rate")) == bag(
        *expected
    )


def test_substring_dedup_matches_reference(spark, records, folder):
    deduplicated = brute_force(records, 50).elements()
    expected = [
        (*counts, hashlib.sha256(b" ".join(words)).hexdigest())
        for *counts, words in deduplicated
    ]
    assert rows(queries.substring_dedup(spark, folder)) == bag(*expected)


def test_curriculum_mix_matches_reference(spark, records, folder):
    by_source = group_records(records, lambda record: record[2])
    weights = dict(
        zip(
            sorted(by_source, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    sizes = {
        source: sum(len(split_words(text)) for _, text, _ in group)
        for source, group in by_source.items()
    }
    budget = sum(sizes.values())
    remaining_weight = sum(weights.values())
    expected = []
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        target = min(3 * sizes[source], budget * weights[source] / remaining_weight)
        budget, remaining_weight, offset = (
            budget - target,
            remaining_weight - weights[source],
            0,
        )
        for doc_id, text, _ in sorted(
            by_source[source], key=lambda record: spark_xxhash64(record[0], 0)
        ):
            size = len(split_words(text))
            n_epochs = sum(
                epoch * sizes[source] + offset + size / 2 < target for epoch in range(3)
            )
            expected.append(
                (doc_id, size, sizes[source], round(target, 3), n_epochs * size)
            )
            offset += size
    actual = [
        (*row[:3], round(row.target, 3), row.taken)
        for row in queries.curriculum_mix(spark, folder).collect()
    ]
    assert bag(*actual) == bag(*expected)


def test_ring_shards_match_reference(spark, records, folder):
    """Assign rows one at a time, in rounds: each pending row probes one ring point, lower virtual nodes first."""
    ring = sorted(
        (spark_xxhash64(shard, node), node, shard)
        for shard in range(40)
        for node in range(1, 129)
    )
    capacities = [
        len(records) // 40 + (shard < len(records) % 40) for shard in range(40)
    ]
    points = [
        (bisect_left(ring, (spark_xxhash64(doc_id),)) % len(ring), doc_id)
        for doc_id, *_ in records
    ]
    pending = sorted(points, key=lambda row: (ring[row[0]][1:], spark_xxhash64(row[1])))
    loads, expected = Counter(), []
    for hop in count():
        pending, current_round = [], pending
        for point, doc_id in current_round:
            if loads[shard := ring[(point + hop) % len(ring)][2]] < capacities[shard]:
                expected.append((doc_id, shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append((point, doc_id))
        if not pending:
            break
    assert rows(queries.ring_shards(spark, folder), "doc_id", "shard", "slot") == bag(
        *expected
    )


def test_line_quality_scores_match_reference(spark, records, folder):
    """Score one document at a time using the trained weights and the standard forward-backward algorithm."""
    labels_df = queries.read_table(spark, folder, "labels").filter(
        "crc32(binary(string(doc_id))) % 4 != 2"
    )
    model = line_quality.train_quality_model(
        queries.read_table(spark, folder, "documents"), labels_df
    )

    def compute_messages(potentials, transitions):
        messages = [np.ones(2)]
        for potential in potentials[:-1]:
            messages.append(
                (message := (messages[-1] * potential) @ transitions) / message.sum()
            )
        return np.array(messages)

    def score_document(text):
        metrics, sizes = line_quality._compute_line_metrics((text or "").encode())
        odds = np.exp(
            line_quality._build_features(line_quality._with_neighbours([metrics]))
            @ model.weights
        )
        potentials = np.column_stack([np.ones(len(odds)), odds])
        transitions = np.exp(model.transitions)
        beliefs = (
            compute_messages(potentials, transitions)
            * potentials
            * compute_messages(potentials[::-1], transitions.T)[::-1]
        )
        return np.average(beliefs[:, 1] / beliefs.sum(axis=1), weights=sizes)

    actual_by_id = group_records(
        queries.line_quality_scores(spark, folder).collect(), lambda row: row.doc_id
    )
    for doc_id, group in group_records(records, lambda record: record[0]).items():
        held_out = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        for row, expected in zip(
            sorted(actual_by_id[doc_id]),
            sorted(score_document(text) for _, text, _ in group),
            strict=True,
        ):
            assert row[1:] == (
                held_out,
                pytest.approx(expected, abs=1e-9),
                expected >= 0.7,
            )
