"""The sales project: six SQL models, deployed by rebuilding only those affected by a change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablewright.frames import conform_to_schema, create_local_df, union_all
from tablewright.functions.expressions import named
from tablewright.functions.numbers import total
from tablewright.jobs.raw import SCHEMAS, RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.plans.changes import (
    IMPACT_SCHEMA,
    PLANS_TABLE,
    apply_changes,
    plan_changes,
)
from tablewright.plans.project import ProjectModel
from tablewright.sources.files import Folder
from tablewright.sources.store import Store


def _latest_records_sql(source_table: str, key: str, condition: str = "true") -> str:
    return f"""
        SELECT * EXCEPT (place)
        FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC) AS place FROM {{{source_table}}})
        WHERE place = 1 AND {condition}
    """


SALES_MODELS = {
    "orders": _latest_records_sql("raw_orders", "order_id"),
    "customers": _latest_records_sql("raw_customers", "customer_id"),
    "lines": "SELECT DISTINCT * FROM {raw_order_lines}",
    "revenue": """
        SELECT * FROM (SELECT customer_id, coalesce(sum(amount), 0) AS amount FROM {orders} GROUP BY ALL)
        SEMI JOIN {customers} USING (customer_id)
    """,
    "tiers": """
        SELECT customer_tier, sum(amount) AS amount FROM {revenue} JOIN {customers} USING (customer_id) GROUP BY ALL
    """,
    "units": """
        SELECT product_id, coalesce(sum(quantity), 0) AS quantity
        FROM {lines} SEMI JOIN {orders} USING (order_id) GROUP BY ALL
    """,
}

# Expression to sum for each model's total. Unlisted models use `amount`.
TOTAL_EXPRESSIONS = {"customers": "0", "lines": "quantity", "units": "quantity"}

# Model changes per release: initial build, exclude national accounts, exclude cancelled orders, then a no-op.
REDEFINITIONS = (
    {},
    {
        "customers": _latest_records_sql(
            "raw_customers", "customer_id", "NOT channel <=> 'National'"
        )
    },
    {
        "orders": _latest_records_sql(
            "raw_orders", "order_id", "NOT status <=> 'cancelled'"
        )
    },
    {},
)


def build_sql_models(
    raw: RawTables, sql_by_model: Mapping[str, str]
) -> list[ProjectModel]:
    """Create models from a mapping of name to SQL. Queries reference raw tables and other models as `{name}`."""
    sources = {
        name: raw.table(name)
        for name in SCHEMAS
        if any(f"{{{name}}}" in sql for sql in sql_by_model.values())
    }
    return [
        ProjectModel.from_sql(raw.spark, name, sql, sources)
        for name, sql in sql_by_model.items()
    ]


def _load_sql_models(raw: RawTables, models_dir: str) -> list[ProjectModel]:
    folder = Folder(raw.spark, models_dir)
    sql_files = [name for name in folder.names() if name.endswith(".sql")]
    return build_sql_models(
        raw, {name.removesuffix(".sql"): folder.read_text(name) for name in sql_files}
    )


@job
def preview_model_changes(raw: RawTables, store: Store, models_dir: str) -> DataFrame:
    """Dry-run a deployment of a directory of `<model>.sql` files, listing the tables to rebuild and their order."""
    return create_local_df(
        store.spark,
        plan_changes(store, _load_sql_models(raw, models_dir)),
        IMPACT_SCHEMA,
    )


@job
def ship_model_changes(raw: RawTables, store: Store, models_dir: str) -> DataFrame:
    """Deploy a directory of `<model>.sql` files, rebuilding only the models affected by the changes."""
    return apply_changes(store, _load_sql_models(raw, models_dir))


def _summarize_table(store: Store, plan_no: int, name: str) -> DataFrame:
    labels = {
        "plan_no": plan_no,
        "model_name": name,
        "built_by": store.notes(name)["built_by"],
    }
    metrics = {
        "row_count": count("*"),
        "total": total(TOTAL_EXPRESSIONS.get(name, "amount")),
    }
    return store.read(name).agg(
        *named({label: lit(value) for label, value in labels.items()} | metrics)
    )


@job
def project_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four sales project releases and return each model's action and published table summary per release."""
    raw, store, sql_by_model, summaries = (
        RawTables(spark, data_dir),
        create_temp_store(spark, "sales-project"),
        SALES_MODELS,
        [],
    )
    for plan_no, overrides in enumerate(REDEFINITIONS, start=1):
        apply_changes(
            store, build_sql_models(raw, sql_by_model := sql_by_model | overrides)
        )
        reader_store = store.reopened()
        summaries += [
            _summarize_table(reader_store, plan_no, name) for name in sql_by_model
        ]
    return conform_to_schema(
        store.read(PLANS_TABLE).join(union_all(summaries), ["plan_no", "model_name"]),
        "plan_no int, model_name string, action string, built_by int, row_count bigint, total decimal(38,2)",
    )
