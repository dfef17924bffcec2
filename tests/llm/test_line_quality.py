import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.frames import create_local_df
from tablewright.llm.chain_crf import ChainCrf
from tablewright.llm.line_quality import score_documents, train_quality_model
from tablewright.llm.queries import line_quality_scores
from tests.llm.corpus import documents, edge_case_records, random_text, sample_texts
from tests.support import rows, sample_dir

LENGTHS = np.array([1, 4, 2])
LABELS = np.array([1, 0, 0, 1, 1, 1, 0])
FEATURES = np.random.default_rng(1).normal(size=(7, 3))
PARAMETERS = np.random.default_rng(2).normal(size=7)


def make_crf(parameters):
    return ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))


def test_marginals_and_likelihood_match_brute_force_enumeration():
    model = make_crf(PARAMETERS)
    label_sequences = np.array(list(product((0, 1), repeat=7)))

    def compute_weight(labels):
        transitions = [
            pair
            for chain in np.split(labels, LENGTHS.cumsum())
            for pair in pairwise(chain)
        ]
        return np.exp(
            model.emissions(FEATURES) @ labels
            + sum(model.transitions[pair] for pair in transitions)
        )

    weights = np.array([compute_weight(labels) for labels in label_sequences])
    assert model.marginals(model.emissions(FEATURES), LENGTHS) == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    assert model.loss(FEATURES, LENGTHS, LABELS)[0] == pytest.approx(
        -np.log(compute_weight(LABELS) / weights.sum())
    )


def test_gradient_matches_finite_differences():
    loss, gradient = make_crf(PARAMETERS).loss(FEATURES, LENGTHS, LABELS)
    perturbed_losses = [
        make_crf(PARAMETERS + delta).loss(FEATURES, LENGTHS, LABELS)[0]
        for delta in np.eye(7) * 1e-6
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_score_is_length_weighted_mean_of_line_scores_and_handles_edge_case_rows(spark):
    good = [
        (
            100 + i,
            "\n".join(random_text(20, (i, line)) + "." for line in range(1 + i % 3)),
        )
        for i in range(30)
    ]
    bad = [
        (200 + i, "\n".join(f"$$$ {i}{line} ###" for line in range(1 + i % 3)))
        for i in range(30)
    ]
    mixed = f"{random_text(60, 'mixed')}.\n\n$$$ 77 ###"
    docs = documents(spark, [*good, *bad, *edge_case_records(), (9, mixed)])
    labels = [
        *((doc_id, 1) for doc_id, _ in good),
        *((doc_id, 0) for doc_id, _ in bad),
        (1, 0),
        (4, 1),
        (4, 1),
        (5, None),
        (None, 1),
    ]
    labels = create_local_df(spark, labels, "doc_id long, quality int")

    scored = score_documents(
        docs, train_quality_model(docs, labels, max_lines=90)
    ).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert (
        min(by_id[doc_id].score for doc_id, _ in good)
        > 0.7
        > max(by_id[doc_id].score for doc_id, _ in bad)
    )
    lengths = [len(line) + 1 for line in mixed.split("\n\n")]
    assert by_id[9].score == pytest.approx(
        np.average(by_id[9].line_scores, weights=lengths)
    )
    assert by_id[9].line_scores[0] > by_id[9].line_scores[1]
    assert set(
        rows(score_documents(docs, train_quality_model(docs, labels.limit(0))), "score")
    ) == {(0.5,)}


def test_mixed_quality_document_score_approximates_fraction_of_good_text(spark):
    """Each synthetic document concatenates a good and a bad document whose labels were held out from training."""
    data_dir = sample_dir("sf0.1")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    texts = dict(sample_texts(data_dir))
    held_out = sorted(rows(labels.filter("doc_id % 3 = 0"), "doc_id", "quality"))
    good, bad = (
        [texts[doc_id] for doc_id, quality in held_out if quality == label]
        for label in (1, 0)
    )
    pairs = list(zip(good, bad, strict=False))
    mixed_df = documents(
        spark,
        [(i, "\n".join(pair if i % 2 else pair[::-1])) for i, pair in enumerate(pairs)],
    )

    scored = score_documents(
        mixed_df, train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    ).collect()
    good_fractions = [len(good) / len(good + bad) for good, bad in pairs]
    assert (
        np.mean([abs(row.score - good_fractions[row.doc_id]) for row in scored]) < 0.05
    )


def test_meets_held_out_accuracy_without_label_leakage(spark, sample_tables, tmp_path):
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    scored = {
        row.doc_id: row for row in line_quality_scores(spark, sample_tables).collect()
    }
    assert all(
        scored[row["doc_id"]].held_out == (row["doc_id"] in held_out) for row in labels
    )
    assert (
        np.mean(
            [
                scored[doc_id].predicted == quality
                for doc_id, quality in held_out.items()
            ]
        )
        >= 0.93
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert {
        row.doc_id: row for row in line_quality_scores(spark, str(tmp_path)).collect()
    } == scored
