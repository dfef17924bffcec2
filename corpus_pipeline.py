"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the columns of `docs`,
including any extra columns. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.curriculum import mix_documents
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.host_rules import drop_rejected
from tablewright.llm.queries import (
    MAX_BIT_DISTANCE,
    SCHEDULES,
    NUM_SHARDS,
    SHINGLE_WORDS,
    read_table,
)
from tablewright.llm.ring import assign_shards_in_order, write_shards
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.plans.resumable import BuildStep, build_missing_tables
from tablewright.session import build_session, materialize
from tablewright.sources.store import Store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and all documents from sources that mostly fail these rules.

    A null source is not treated as a host. Long texts are evaluated without truncation, duplicate rows get the
    same result, and a metric exactly at its threshold passes.
    """
    return drop_rejected(docs, host="source")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact or near duplicates, breaking ties by content.

    Null and empty texts form a single group, so one of them is kept. Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an exact or edited copy of a benchmark item. Null and empty texts are kept.

    Long texts are searched without truncation, duplicate rows get the same result, and a match exactly at the
    threshold is dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times according to the data mixture, and return the rows in training order.

    Null and empty texts are dropped. Long texts are never truncated, duplicate rows count as separate documents,
    and ties are broken by content.
    """
    return mix_documents(docs, SCHEDULES)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, overwriting any existing columns with those names.

    Null texts, long texts and duplicate rows are all included. Slots and tie-breaking follow the order of `docs`:
    file order for a stored table, and DataFrame order otherwise. Shards therefore follow the curriculum whether
    or not the mixture was persisted. Sort `docs` to get a different order.
    """
    return assign_shards_in_order(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_corpus(store: Store, data_dir: str, run_id: str) -> DataFrame:
    """Run all stages like `run`, but persist each result by publishing it to `store` under the stage name.

    Restarting an interrupted run with the same `run_id` resumes after the last completed stage.
    """
    docs = read_table(store.spark, data_dir, "documents")
    for name, stage in STAGES:
        build_missing_tables(
            store,
            [BuildStep(name, partial(stage, store.spark, docs, data_dir))],
            run_id,
        )
        # A downstream stage counts as complete only if it was built from this exact upstream output.
        docs = store.read(name)
        run_id = store[name].folders[0]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build the corpus, print the row count after each stage, and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--store", required=True, help="the folder that keeps each stage's result"
    )
    parser.add_argument(
        "--run-id", required=True, help="give the same one again to resume a run"
    )
    parser.add_argument(
        "--shards-dir",
        required=True,
        help="a new folder, which gets one subfolder per shard",
    )
    args = parser.parse_args(argv)

    store = Store(build_session(), args.store)
    sharded_df = build_corpus(store, args.data_dir, args.run_id)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count():,} rows")
    write_shards(sharded_df, args.shards_dir)


if __name__ == "__main__":
    main()
