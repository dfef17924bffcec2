import uuid

import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.sources.gateway import SETTINGS_PREFIX, JdbcGateway
from tests.support import rows


@pytest.fixture
def source(spark):
    return create_local_df(
        spark, [(1, " 007\t"), (2, "1.0"), (3, ""), (4, None)], "id int, code string"
    )


@pytest.fixture(scope="module")
def entries(spark):
    return spark.range(400).selectExpr(
        "id",
        "nullif(id, 7) AS order_id",
        "CAST(id / 100 AS decimal(18,2)) AS amount",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS posted_at",
    )


@pytest.fixture(scope="module")
def gateway(spark, entries):
    """Return a gateway to an in-memory Derby database embedded in Spark's JVM, so no server or port is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    gateway = JdbcGateway(f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")
    gateway.create_table("entries", entries)
    gateway.create_table("nothing", entries.limit(0))
    return gateway


def test_gateway_loads_from_spark_config_and_hides_options_in_repr(spark, configure):
    with pytest.raises(DeclarationError):
        JdbcGateway.named(spark, "finance")
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:example:finance", "quote": "`", "password": "not-a-secret"}
    configure(
        {f"{SETTINGS_PREFIX}.finance.{key}": value for key, value in settings.items()}
    )
    gateway = JdbcGateway.named(spark, "finance")
    assert gateway == JdbcGateway(
        "jdbc:example:finance", {"password": "not-a-secret"}, "`"
    )
    assert "not-a-secret" not in repr(gateway)
