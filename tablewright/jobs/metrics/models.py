"""Semantic models: the single source of truth for shared measures, segments and joins."""

from pyspark.sql import DataFrame

from tablewright.jobs.raw import RawTables
from tablewright.semantic import (
    Dimension,
    Flow,
    Join,
    Measure,
    Metric,
    On,
    Ratio,
    Segment,
    SemanticModel,
    Stock,
)

REVENUE_BY_SEGMENT = Metric(
    "revenue_by_segment",
    "orders.total_revenue",
    "orders.order_date",
    "month",
    ["customer_tier", "customers.region"],
)
INSTALLATION_FAILURE_RATE = Metric(
    "installation_failure_rate",
    "installs.failure_rate",
    "install_date",
    "week",
    ["release_version", "device_type"],
)
SIGNUPS_BY_CHANNEL = Metric(
    "signups_by_channel",
    "signups.total_signups",
    "signup_at",
    "month",
    ["signups.channel"],
)
CHURN_RATE = Metric(
    "churn_rate",
    "renewals.churn_rate",
    "renewal_month",
    "month",
    ["plan_type", "customer_tier"],
)

_IS_ACTIVE = "status = 'Active'"
_IS_PREMIUM = "customer_tier IN ('gold', 'platinum')"
_IS_COMPLETED = "status = 'completed'"


def _identifier_dimensions(*names: str) -> list[Dimension]:
    return [Dimension(name, role="identifier") for name in names]


def customers_model(raw: RawTables) -> SemanticModel:
    """Build the customers model: one row per customer, using the latest version."""
    return SemanticModel(
        "customers",
        raw.customers(),
        dimensions=[
            *_identifier_dimensions("customer_id"),
            "customer_tier",
            "region",
            "channel",
        ],
        measures=[Measure("customer_count", "count")],
        segments=[
            Segment("active_customers", _IS_ACTIVE),
            Segment("premium_customers", _IS_PREMIUM),
            Segment("active_premium", f"{_IS_ACTIVE} AND {_IS_PREMIUM}"),
        ],
    )


def products_model(raw: RawTables, role: str) -> SemanticModel:
    """Build the role-playing product dimension: `lead_products` for orders or `line_products` for order lines."""
    return SemanticModel(
        role,
        raw.table("raw_products"),
        [*_identifier_dimensions("product_id"), "product_type"],
    )


def orders_model(raw: RawTables) -> SemanticModel:
    """Build the orders model: one row per order of any status, using the latest version."""
    large_tool_filters = [
        _IS_COMPLETED,
        "amount >= 100",
        On("lead_products", "product_type = 'tools'"),
    ]
    return SemanticModel(
        "orders",
        raw.orders(),
        dimensions=[
            *_identifier_dimensions("order_id", "customer_id", "product_id"),
            "site",
            "status",
            "order_date",
        ],
        measures=[
            Measure("total_orders", "count", behavior=Flow()),
            Measure("buyer_count", "count_distinct", "customer_id"),
            Measure("total_revenue", "sum", "amount", behavior=Flow()),
            Measure("avg_amount", "avg", "amount"),
            Measure("min_amount", "min", "amount"),
            Measure("max_amount", "max", "amount"),
            Measure(
                "avg_order_value",
                "number",
                behavior=Ratio("total_revenue", "total_orders"),
            ),
            Measure("last_order_at", "time", "max(order_date)"),
            Measure(
                "last_status",
                "string",
                "max_by(status, nvl2(order_date, struct(order_date, order_id), NULL))",
            ),
            Measure("has_negative", "boolean", "bool_or(amount < 0)", default=False),
            Measure(
                "cancelled_orders",
                "count",
                filters=["status = 'cancelled'"],
                behavior=Flow(),
            ),
            Measure(
                "completed_revenue",
                "sum",
                "amount",
                filters=[_IS_COMPLETED],
                behavior=Flow(),
            ),
            Measure(
                "large_tool_revenue",
                "sum",
                "amount",
                filters=large_tool_filters,
                behavior=Flow(),
            ),
        ],
        joins=[
            Join("customers", "customer_id", "many_to_one"),
            Join("lead_products", "product_id", "many_to_one"),
            Join("lines", "order_id", "one_to_many"),
        ],
    )


def lines_model(raw: RawTables) -> SemanticModel:
    """Build the lines model: one row per order line."""
    return SemanticModel(
        "lines",
        raw.table("raw_order_lines").dropDuplicates(["order_id", "line_no"]),
        dimensions=[
            Dimension("unit_price", format="currency"),
            Dimension("discount_rate", format="percent"),
        ],
        measures=[
            Measure("line_count", "count"),
            Measure("total_units", "sum", "quantity"),
        ],
        joins=[
            Join("orders", "order_id", "many_to_one"),
            Join("line_products", "product_id", "many_to_one"),
        ],
    )


def quotes_model(raw: RawTables) -> SemanticModel:
    """Build the quotes model: one row per price quote."""
    return SemanticModel(
        "quotes",
        raw.table("price_quotes"),
        dimensions=[*_identifier_dimensions("quote_id"), "quoted_at"],
        measures=[Measure("total_quotes", "count", behavior=Flow())],
        joins=[Join("customers", "customer_id", "many_to_one")],
    )


def install_measures() -> dict[str, Measure]:
    """Return the install measures shared by the batch model and the streaming job, keyed by name."""
    measures = [
        Measure("total_installs", "count", behavior=Flow()),
        Measure("failed_installs", "count", filters=["NOT succeeded"], behavior=Flow()),
        Measure("finished_installs", "count", "succeeded", behavior=Flow()),
        Measure(
            "failure_rate",
            "number",
            behavior=Ratio("failed_installs", "finished_installs"),
        ),
    ]
    return {measure.name: measure for measure in measures}


def installs_model(raw: RawTables) -> SemanticModel:
    """Build the installs model: one row per attempt to install a release."""
    dimensions = ["release_version", "device_type", "install_date"]
    attempts = raw.once("raw_installs", *dimensions, "succeeded")
    return SemanticModel(
        "installs", attempts, dimensions, list(install_measures().values())
    )


def device_reports_model(raw: RawTables) -> SemanticModel:
    """Build the model of reports with a device ID. Duplicates are kept, as they cannot affect a distinct count."""
    return SemanticModel(
        "device_reports",
        raw.table("raw_installs").dropna(subset="device_id"),
        dimensions=["region", "install_date"],
        measures=[
            Measure("active_devices", "count_distinct", "device_id", approximate=True)
        ],
    )


def subscriptions_model(snapshots: DataFrame) -> SemanticModel:
    """Build the subscriptions model: one row per account and day. MRR is semi-additive, never summed across days."""
    opening = Stock("snapshot_at", "first", "day")
    closing = Stock("snapshot_at", "last", "day")
    return SemanticModel(
        "subscriptions",
        snapshots,
        dimensions=[
            *_identifier_dimensions("account_id"),
            "plan_type",
            Dimension(
                "snapshot_at", "CAST(snapshot_date AS timestamp_ntz)", grain="day"
            ),
        ],
        measures=[
            Measure("account_days", "count", behavior=Flow()),
            Measure("active_accounts", "count", behavior=closing),
            Measure("paying_accounts", "count", filters=["mrr > 0"], behavior=closing),
            Measure("opening_mrr", "sum", "mrr", behavior=opening),
            Measure("closing_mrr", "sum", "mrr", behavior=closing),
            Measure(
                "closing_arr", "number", "12 * closing_mrr", inputs=["closing_mrr"]
            ),
            Measure(
                "mrr_per_account",
                "number",
                behavior=Ratio("closing_mrr", "paying_accounts"),
            ),
            Measure("last_snapshot_at", "time", "max(snapshot_date)"),
        ],
        joins=[Join("customers", "customer_id", "many_to_one")],
    )


def signups_model(first_versions: DataFrame) -> SemanticModel:
    """Build the signups model: each customer's earliest record. The source has only a date, cast to a timestamp."""
    return SemanticModel(
        "signups",
        first_versions,
        dimensions=[
            "channel",
            Dimension("signup_at", "CAST(signup_date AS timestamp_ntz)", grain="day"),
        ],
        measures=[Measure("total_signups", "count", behavior=Flow())],
    )


def renewals_model(renewals: DataFrame) -> SemanticModel:
    """Build the renewals model: one row per month and account active at its start, with a `churned` flag."""
    return SemanticModel(
        "renewals",
        renewals,
        dimensions=["plan_type", Dimension("renewal_month", grain="month")],
        measures=[
            Measure("opening_accounts", "count"),
            Measure("churned_accounts", "count", filters=["churned"], behavior=Flow()),
            Measure(
                "churn_rate",
                "number",
                behavior=Ratio("churned_accounts", "opening_accounts"),
            ),
            Measure(
                "churned_mrr",
                "sum",
                "mrr",
                filters=["churned"],
                behavior=Flow(),
                default=0,
            ),
        ],
        joins=[Join("customers", "customer_id", "many_to_one")],
    )


def movements_model(movements: DataFrame) -> SemanticModel:
    """Build the movements model: one row per change in an account's MRR. Unlike MRR, changes are additive over time."""
    return SemanticModel(
        "movements",
        movements,
        dimensions=["movement", Dimension("moved_at", grain="day")],
        measures=[
            Measure("moved_accounts", "count_distinct", "account_id"),
            Measure("mrr_change", "sum", "change", behavior=Flow()),
        ],
    )
