"""The revenue project: a DAG of six models that are refreshed together."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablewright.frames import conform_to_schema, union_all
from tablewright.functions.expressions import named
from tablewright.functions.numbers import total
from tablewright.functions.time import truncate_datetime, timestamp_literal
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.plans.project import (
    RUNS_TABLE,
    ProjectModel,
    built_at,
    refresh_project,
)
from tablewright.quality import audits
from tablewright.sources.store import Store

RUN_TIMES = (datetime(2024, 4, 1, 6), datetime(2024, 4, 10, 6), datetime(2024, 7, 1, 6))

# Expression for the monetary amount of a row in each model.
AMOUNT_EXPRESSIONS = {
    "orders": "amount",
    "customers": "0",
    "accounts": "mrr",
    "revenue": "amount",
    "recurring": "mrr",
    "overview": "amount",
}


def revenue_models(raw: RawTables, run_at: datetime) -> list[ProjectModel]:
    """Define the models as of `run_at`, using rows loaded before that time and snapshots from earlier days."""
    raw_as_of = replace(raw, before=run_at)
    snapshots = replace(raw, before=truncate_datetime(run_at, "day")).table(
        "raw_subscriptions"
    )

    def build_accounts() -> DataFrame:
        return snapshots.filter(
            col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
        ).distinct()

    def create_customer_totals_model(name: str, source: str) -> ProjectModel:
        def build(source_df: DataFrame, customers: DataFrame) -> DataFrame:
            totals_df = source_df.groupBy("customer_id").agg(
                total(AMOUNT_EXPRESSIONS[source]).alias(AMOUNT_EXPRESSIONS[name])
            )
            return totals_df.join(customers, "customer_id", "left_semi")

        return ProjectModel(name, build, [source, "customers"])

    def build_overview(revenue: DataFrame, recurring: DataFrame) -> DataFrame:
        combined_df = revenue.unionByName(recurring.withColumnRenamed("mrr", "amount"))
        return combined_df.groupBy("customer_id").agg(total("amount").alias("amount"))

    return [
        ProjectModel("orders", raw_as_of.orders),
        ProjectModel("customers", raw_as_of.customers),
        ProjectModel(
            "accounts",
            build_accounts,
            audits=[audits.forall({"has_sound_mrr": "mrr IS NOT NULL AND mrr >= 0"})],
        ),
        create_customer_totals_model("revenue", "orders"),
        create_customer_totals_model("recurring", "accounts"),
        ProjectModel("overview", build_overview, ["revenue", "recurring"]),
    ]


@job
def refresh_revenue_project(
    raw: RawTables, store: Store, run_at: datetime
) -> DataFrame:
    """Rebuild the six revenue models. An invalid subscription snapshot blocks only the models that depend on it."""
    return refresh_project(store, revenue_models(raw, run_at), run_at)


def _summarize_table(store: Store, name: str) -> DataFrame:
    labels = {
        "model_name": lit(name),
        "built_at": timestamp_literal(built_at(store, name)),
    }
    return store.read(name).agg(
        *named(
            {
                **labels,
                "row_count": count("*"),
                "total": total(AMOUNT_EXPRESSIONS[name]),
            }
        )
    )


@job
def project_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue project three times and return each model's outcome and published table summary per run."""
    raw = RawTables(spark, data_dir)
    store = create_temp_store(spark, "revenue-project")
    summaries = []
    for run_at in RUN_TIMES:
        refresh_revenue_project(raw, store, run_at)
        reader_store = store.reopened()
        summaries += [
            _summarize_table(reader_store, name).withColumn(
                "run_at", timestamp_literal(run_at)
            )
            for name in AMOUNT_EXPRESSIONS
            if name in reader_store
        ]
    return conform_to_schema(
        store.read(RUNS_TABLE).join(
            union_all(summaries), ["run_at", "model_name"], "left"
        ),
        "run_at timestamp_ntz, model_name string, outcome string, built_at timestamp_ntz, row_count bigint, "
        "total decimal(28,2)",
    )
