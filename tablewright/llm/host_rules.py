"""Quality filters for documents and for the hosts they come from.

A host that serves mostly low-quality pages is rejected entirely, including its pages that pass. A raw failure rate
would reject small hosts by chance alone, so each rate is first shrunk towards a beta prior fitted to all hosts.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
)

from tablewright.functions.expressions import Expression, as_column
from tablewright.llm.arrays import merge_spans
from tablewright.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    rowwise_arrow_udf,
    utf8_bytes,
    row_struct,
)
from tablewright.operators.joins import enrich, filter_by_existence
from tablewright.session import materialize

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Lower and upper bounds on the prior's strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds. The base rules reject a document outright; the others only count against its host."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document is too short or has too many words in repeated n-grams."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeated_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return whether a document fails a base rule or has too many symbols or duplicate lines."""
        too_many_symbols = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "word_chars"
        )
        too_many_dup_lines = 100 * col(
            "n_dup_lines"
        ) > self.max_duplicate_line_percent * col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_documents(
    docs: DataFrame,
    host: Expression = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each input row's `doc_id`, `METRIC_COLUMNS`, `base_failed`, `kept`, `host_rate` and `host_rejected`.

    A document is kept if it passes the base rules and its host is not rejected. A null or empty text has no
    words and fails. A document with a null host is evaluated on its own. Duplicate rows each count towards their host,
    a rate equal to the threshold passes, and extra columns are ignored. Very long texts are measured in full, and
    empty input returns no rows.
    """
    return _apply_rules(docs, as_column(host), rules).drop(*DOC_KEY_COLUMNS)


def drop_rejected(
    docs: DataFrame,
    host: Expression = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with all columns unchanged."""
    host = as_column(host)
    rejected = _apply_rules(docs, host, rules).filter(~col("kept"))
    return filter_by_existence(
        docs.select(row_struct(), *doc_key_columns(host)),
        rejected,
        DOC_KEY_COLUMNS,
        exists=False,
    ).select("row.*")


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercased host without a leading `www.` or `m.`, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.+\.)", ""
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate rows of `host` and `any_failed` into each host's counts, smoothed failure rate and rejection flag.

    Counts are aggregated map-side, so even a very large host shuffles only one row per task.
    """
    hosts = doc_results.dropna(subset="host").groupBy("host")
    hosts = hosts.agg(
        count("*").alias("host_docs"), count_if("any_failed").alias("host_failures")
    )
    alpha, beta = fit_beta_prior(hosts)
    smoothed_rate = (col("host_failures") + alpha) / (col("host_docs") + (alpha + beta))
    return hosts.withColumns(
        {"host_rate": smoothed_rate, "host_rejected": smoothed_rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments and return (alpha, beta).

    The variance of the observed rates is part sampling noise and part true between-host variance; only the latter
    weakens the prior. Hosts are weighted equally so that one very large host does not dominate the fit.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, sampling_noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_docs"))
    ).first()
    mean, strength = mean or 0.0, _STRONGEST_PRIOR
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _apply_rules(docs: DataFrame, host: Column, rules: QualityThresholds) -> DataFrame:
    """Apply the document and host rules. Texts are scanned once; later steps use the materialized metrics."""
    metrics_udf = rowwise_arrow_udf(
        partial(measure_text, window=rules.repeat_window),
        ", ".join(f"{m} long" for m in METRIC_COLUMNS),
    )
    metrics = docs.select(
        *doc_key_columns(host),
        "doc_id",
        metrics_udf(utf8_bytes("text")).alias("counts"),
        host.alias("host"),
    )
    doc_results = materialize(
        metrics.select(*DOC_KEY_COLUMNS, "doc_id", "counts.*", "host")
    )
    doc_results = doc_results.withColumns(
        {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
    )
    evaluated = enrich(
        doc_results, evaluate_hosts(doc_results, rules.max_host_failure_rate), "host"
    )
    evaluated = evaluated.fillna(False, "host_rejected")
    return evaluated.withColumn("kept", ~col("base_failed") & ~col("host_rejected"))


def measure_text(text: bytes, window: int) -> tuple[int, ...]:
    """Compute the `METRIC_COLUMNS` values for one text. Blank lines are not counted."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _NON_WORD_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words, window),
        len(lines),
    )


def _count_repeated_words(words: list[bytes], window: int) -> int:
    """Count the words covered by a repeated n-gram of length `window`. Only n-grams with equal hashes are compared."""
    ngrams = zip(
        *(islice(words, offset, None) for offset in range(window)), strict=False
    )
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[i : i + window]) for i in candidates)
    starts = np.array(
        [i for i in candidates if counts[tuple(words[i : i + window])] > 1]
    )
    return sum(end - start for start, end in merge_spans(starts, starts + window))
