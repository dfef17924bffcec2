"""Score document quality line by line with a conditional random field (CRF).

Each line is labelled good or bad from its own features and those of its neighbours. A document's score is the
length-weighted mean of its lines' marginal probabilities of being good, i.e. the expected fraction of good text.
"""

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    length,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import offsets_from_sizes
from tablewright.llm.chain_crf import ChainCrf, fit_chain_crf
from tablewright.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD,
    doc_key_columns,
    rowwise_arrow_udf,
    python_values,
    utf8_bytes,
)
from tablewright.operators.python_models import make_arrow_udf
from tablewright.operators.staging import get_earliest
from tablewright.session import materialize

# Byte classes whose per-line frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&<>=_~^\\/{}[]",
    "|",
    "!?",
    ".,;:",
    string.whitespace,
)
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if chr(byte) in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')

# Knots for the piecewise-linear expansion of a line's own metrics, which range from 0 to 1.
_KNOTS = (0.0, 0.15, 0.3, 0.45, 0.6, 0.8)
_NUM_LINE_METRICS = len(_BYTE_CLASSES) + 9
_LINE_BATCH_SIZE = 20_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_lines: int = 80_000,
    penalty: float = 0.1,
) -> ChainCrf:
    """Fit the CRF to `labels` with columns `doc_id` and `quality` (1 good, 0 bad). Lines inherit the document label.

    Trains on whole documents sampled by a hash of their id, up to `max_documents` documents and `max_lines` total
    lines. Labels are constant within a document, so good and bad documents are also concatenated in pairs to provide
    examples of label transitions. Only features are collected to the driver, for at most twice `max_lines` lines.

    Null labels and ids are skipped, duplicate rows count once, and conflicting labels resolve to bad. With no
    training data, the model scores every text 0.5.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
    labels = labels.agg(F.min("quality").cast("int").alias("label")).withColumn(
        "lot", xxhash64("doc_id")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(labels.orderBy("lot").limit(max_documents)), "doc_id"
    )
    metrics = rowwise_arrow_udf(
        lambda text: _compute_line_metrics(text)[0].tobytes(), "binary"
    )(utf8_bytes("text")).alias("measures")
    featurized = materialize(
        labelled.select("lot", *doc_key_columns(), "label", "text", metrics)
    )

    n_lines = (
        length("measures") / (_NUM_LINE_METRICS * np.dtype(np.float32).itemsize)
    ).cast("int")
    sample = get_earliest(
        featurized.withColumn("lines", n_lines).filter(n_lines <= max_lines),
        ["doc"],
        DOC_KEY_COLUMNS,
    )
    label_rank = (
        row_number().over(Window.partitionBy("label").orderBy("lot")).alias("turn")
    )
    totals = sample.select(
        "doc",
        label_rank,
        F.sum("lines").over(Window.orderBy("lot")).alias("lines_so_far"),
    )
    sample = sample.join(
        broadcast(totals.filter(col("lines_so_far") <= max_lines)), "doc"
    )

    pairs = _concat_good_bad_pairs(sample).select("lot", "label", "lines", metrics)
    return _fit_model(
        sorted(sample.select(*pairs.columns).unionByName(pairs).collect()), penalty
    )


def quality_score(text: Column | str, model: ChainCrf) -> Column:
    """Return a struct of the text's overall `score`, from 0 to 1, and the `line_scores` of its non-blank lines."""
    return make_arrow_udf(
        partial(_score_texts, model), "score double, line_scores array<double>"
    )(utf8_bytes(text))


def score_documents(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return `doc_id`, `score` and `line_scores` for every input row, including duplicates.

    Scores depend only on the text. Null or blank texts are scored as a single empty line, and long texts are not
    truncated. An empty input returns no rows, other columns are ignored, and no shuffle is required.
    """
    return docs.select("doc_id", quality_score("text", model).alias("quality")).select(
        "doc_id", "quality.*"
    )


def _concat_good_bad_pairs(sample: DataFrame) -> DataFrame:
    """Concatenate each `turn`'s good and bad text, alternating their order. Other columns come from the first text."""
    document = struct("lot", "label", "lines", "text")
    sort_key = (col("turn") + col("label")) % 2
    pairs = sample.filter(col("text").rlike(WORD)).groupBy("turn")
    pairs = pairs.agg(
        min_by(document, sort_key).alias("head"),
        max_by(document, sort_key).alias("tail"),
    )
    text = concat_ws("\n", "head.text", "tail.text").alias("text")
    return pairs.filter("head.label != tail.label").select(
        "head.lot", "head.label", "head.lines", text
    )


def _fit_model(examples: list[Row], penalty: float) -> ChainCrf:
    """Fit the CRF, assigning `label` to the first `lines` lines of each example and the opposite label to the rest."""
    chains = [
        np.frombuffer(row.measures, np.float32).reshape(-1, _NUM_LINE_METRICS)
        for row in examples
    ]
    labels = [
        row.label ^ (i >= row.lines)
        for row, chain in zip(examples, chains)
        for i in range(len(chain))
    ]
    lengths = np.array([len(chain) for chain in chains], int)
    return fit_chain_crf(
        _build_features(_with_neighbours(chains)),
        lengths,
        np.array(labels, int),
        penalty,
    )


def _score_texts(model: ChainCrf, texts: pa.Array) -> pa.Array:
    results = [
        pa.array(
            [],
            pa.struct(
                [("score", pa.float64()), ("line_scores", pa.list_(pa.float64()))]
            ),
        )
    ]
    for chains, sizes in _iter_metric_batches(texts):
        lengths = np.array([len(chain) for chain in chains])
        sizes = np.hstack(sizes)
        lines = _with_neighbours(chains)
        chunks = np.split(lines, range(_LINE_BATCH_SIZE, len(lines), _LINE_BATCH_SIZE))
        p_good = model.marginals(
            np.hstack([model.emissions(_build_features(chunk)) for chunk in chunks]),
            lengths,
        )
        starts = offsets_from_sizes(lengths)
        scores = np.add.reduceat(p_good * sizes, starts) / np.add.reduceat(
            sizes, starts
        )
        line_scores = pa.ListArray.from_arrays(
            np.append(starts, len(p_good)).astype(np.int32), p_good
        )
        results.append(
            pa.StructArray.from_arrays(
                [scores.clip(0, 1), line_scores], ["score", "line_scores"]
            )
        )
    return pa.concat_arrays(results)


def _iter_metric_batches(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    chains, sizes, n_lines = [], [], 0
    for text in python_values(texts):
        metrics, line_sizes = _compute_line_metrics(text)
        chains.append(metrics)
        sizes.append(line_sizes)
        if (n_lines := n_lines + len(metrics)) >= _LINE_BATCH_SIZE:
            yield chains, sizes
            chains, sizes, n_lines = [], [], 0
    if chains:
        yield chains, sizes


def _compute_line_metrics(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of metrics per line, and each line's length in characters including the newline."""
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())] or [
        b""
    ]
    line_counts = Counter(lines)
    line_words = [line.split() for line in lines]
    log_words = _log_scale(sum(map(len, line_words)))
    compression_ratio = len(zlib.compress(text, 1)) / (len(text) + 16)
    rows = []
    for line, words in zip(lines, line_words, strict=True):
        classes, n_bytes, n_words = (
            line.translate(_CLASS_OF_BYTE),
            len(line) or 1,
            len(words) or 1,
        )
        class_freqs = [
            math.sqrt(classes.count(i) / n_bytes) for i in range(len(_BYTE_CLASSES))
        ]
        word_stats = [
            _log_scale(len(words)),
            n_bytes / n_words / 20,
            1 - len(set(words)) / n_words,
        ]
        short_word_ratio = sum(len(word) <= 3 for word in words) / n_words
        layout = [line.endswith(_SENTENCE_ENDS), 1 - 1 / line_counts[line]]
        rows.append(
            [
                1,
                *class_freqs,
                *word_stats,
                short_word_ratio,
                *layout,
                log_words,
                compression_ratio,
            ]
        )
    sizes = np.array([len(line.decode(errors="replace")) + 1 for line in lines])
    return np.array(rows, np.float32).clip(0, 1), sizes


def _log_scale(count: int) -> float:
    return math.log1p(count) / 8


def _with_neighbours(chains: list[np.ndarray]) -> np.ndarray:
    """Return the previous, current and next line's metrics for each line, zero-padded at document boundaries."""
    padding = np.zeros((1, _NUM_LINE_METRICS), np.float32)
    padded = np.vstack(
        [padding, *(rows for chain in chains for rows in (chain, padding))]
    )
    line_indices = np.flatnonzero(padded[:, 0])
    return padded[line_indices[:, None] + [-1, 0, 1]]


def _build_features(lines: np.ndarray) -> np.ndarray:
    before, curr, after = lines.transpose(1, 0, 2)
    return np.hstack(
        [
            before,
            after,
            curr[:, :1],
            *(np.maximum(curr[:, 1:] - knot, 0) for knot in _KNOTS),
        ],
        dtype=float,
    )
