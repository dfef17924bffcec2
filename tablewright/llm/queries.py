"""Queries that run each corpus operator with production parameters on the full tables in a data directory.

The queries return reports of counts and digests. Call the operators directly to get texts, spans and files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
    when,
)

from tablewright.llm import personal_data, secret_scan
from tablewright.llm.alignment import COUNT_COLUMNS, align_tokens, with_pair_support
from tablewright.llm.curriculum import plan_mix, assign_schedules_round_robin
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.documents import utf8_bytes, word_count
from tablewright.llm.findings import listed, filter_spans_by_kind
from tablewright.llm.host_rules import evaluate_documents
from tablewright.llm.line_quality import score_documents, train_quality_model
from tablewright.llm.packing import pack_documents
from tablewright.llm.periodic_runs import collapse_loops
from tablewright.llm.ring import assign_shards
from tablewright.llm.simhash import find_near_duplicate_groups
from tablewright.llm.substrings import remove_repeated_passages
from tablewright.llm.suffix_arrays import remove_repeated_bytes
from tablewright.llm.tokens import TokenizerFile
from tablewright.session import materialize

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_SHARDS = 40
MIN_QUALITY = 0.7
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1

# Sampling weights at the start, middle and end of training. They integrate to 5, 2 and 1, and shift weight
# from the largest sources to the rarest ones towards the end.
SCHEDULES = ((6, 5.25, 3.5), (1.5, 2, 2.5), (0.5, 0.75, 2))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `benchmark` or `labels`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality rule counts and whether it is kept, using `source` as the host column."""
    evaluated_df = evaluate_documents(
        read_table(spark, data_dir, "documents"), host="source"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "host_rate"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing passages of 50 or more words that appear in an earlier document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _hash_words("kept_text").alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the closest match's edit distance."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        get("matches", 0)["edit_distance"].alias("edit_distance"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per exact or fuzzy match of a benchmark item in a document, with its edit distance."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select("doc_id", inline("matches"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing substrings of 100 or more bytes that also start earlier in the corpus."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    summary_cols = [
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    ]
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the data mix samples from each document, ordered by first training position."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = plan_mix(
        sizes_df, assign_schedules_round_robin(sizes_df, SCHEDULES), size="size"
    )
    report_df = plan_df.select(
        "row.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return report_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    return _build_span_report(
        secret_scan.scan_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.BASE_KINDS,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    spans_df = personal_data.scan_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(spans_df, personal_data.BASE_KINDS)


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot. Shards differ by at most one row; `size` includes a 16-byte header."""
    size = length(utf8_bytes("text")).cast("long") + 16
    checksum = crc32(utf8_bytes("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    balance_mode = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(materialize(docs), NUM_SHARDS).select(
        *docs.columns, balance_mode, "shard", "slot", grown_shard
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    scored_df = score_documents(
        docs, train_quality_model(docs, labels.filter(~is_held_out))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def build_repetition_report(docs: DataFrame) -> DataFrame:
    """Report each document's number of periodic runs, its longest run, and digests of the runs and collapsed text."""
    collapsed_df = collapse_loops(docs, min_repeats=4, min_words=6)
    longest_run = array_min(
        transform("runs", lambda run: struct(-run.length, run.alias("run")))
    )["run"]
    formatted_runs = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return collapsed_df.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        _hash_words("collapsed_text").alias("collapsed_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each document's byte-level and SentencePiece tokens align, and how frequent the aligned pairs are."""
    byte_bpe, piece_bpe = (
        TokenizerFile.read(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned_df = align_tokens(
        read_table(spark, data_dir, "documents"),
        byte_bpe,
        piece_bpe,
        ["groups", "id_pairs"],
    )
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    support_df = with_pair_support(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return support_df.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document's token chunks in the packed training sequences."""
    tokenizer = TokenizerFile.read(
        "word_bpe_49k.json", tokenizer_dir, plain_specials=False
    )
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    ).drop("ids")


def _hash_words(text_col: str) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces."""
    return sha2(trim(regexp_replace(text_col, r"\s{2,}|[\x09-\x0D]", " ")), 256)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    count_cols = [
        F.size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(listed(filter_spans_by_kind("spans", *base_kinds)), 256).alias(
        "base_sha256"
    )
    all_span_cols = listed("spans").alias("spans"), F.size("spans").cast("long").alias(
        "n_spans"
    )
    return spans_df.select("doc_id", *count_cols, digest, *all_span_cols)
