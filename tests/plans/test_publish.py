import json

import pytest

from tablewright.errors import AuditFailedError
from tablewright.frames import create_local_df
from tablewright.plans.environments import Environment
from tablewright.plans.publish import (
    VIOLATIONS_TABLE,
    full_refresh,
    publish_candidates_in_order,
    publish,
)
from tablewright.plans.resumable import BuildStep, build_missing_tables
from tablewright.quality import audits
from tests.support import bag, crash_at_commit, rows


def test_failed_audit_keeps_previous_table_and_records_violations_of_every_audit(
    spark, store
):
    blocking_audits = [*audits.grain("id"), audits.number_of_rows(2)]
    full_refresh(store, "t", spark.range(2), blocking_audits)
    with pytest.raises(AuditFailedError) as exc_info:
        full_refresh(
            store,
            "t",
            create_local_df(spark, [[None], [5], [5]], "id bigint"),
            blocking_audits,
        )
    assert exc_info.value.failures == {
        ("t", "grain_not_null"): 1,
        ("t", "grain_unique"): 1,
    }

    reopened_store = store.reopened()
    assert rows(reopened_store.read("t")) == bag((0,), (1,))
    assert {
        row.audit: json.loads(row.violation)
        for row in reopened_store.read(VIOLATIONS_TABLE).collect()
    } == {
        "grain_not_null": {"id": None, "null_columns": "id"},
        "grain_unique": {"id": 5, "row_count": 2},
    }


def test_multi_table_publish_is_atomic(spark, store):
    builds = store.write_all({"facts": spark.range(3), "lookup": spark.range(2)})
    with pytest.raises(AuditFailedError):
        publish(
            store,
            builds,
            {"facts": [audits.has_parent(store.read(builds["lookup"]), "id")]},
        )
    assert store.reopened().names() == [VIOLATIONS_TABLE]


def test_candidates_replace_table_only_if_audits_pass(spark, store):
    candidates_df = create_local_df(
        spark,
        [(1, None), (2, 1), (2, 2), (3, None), (3, 3), (4, 4)],
        "week int, value int",
    )
    report_df = publish_candidates_in_order(
        store, "t", candidates_df, "week", [audits.not_null("value")]
    )
    assert rows(
        report_df, "week", "not_null", "passed", "live_candidate", "live_rows"
    ) == bag(
        (1, 1, False, None, 0),
        (2, 0, True, 2, 2),
        (3, 1, False, 2, 2),
        (4, 0, True, 4, 1),
    )
    assert rows(store.reopened().read("t")) == bag((4, 4))
    assert store.read(VIOLATIONS_TABLE).count() == 2


def test_prod_is_unchanged_until_promotion_and_then_reuses_audited_files(spark, store):
    prod = Environment(store, "prod")
    dev = Environment(store, "dev", base=prod)
    prod.build("t", spark.range(2).selectExpr("id", "0 AS value"))
    assert rows(dev.read("t")) == rows(prod.read("t"))

    dev.build("t", spark.range(1, 3).selectExpr("id", "1 AS value"), audits.grain("id"))
    assert rows(prod.read("t")) == bag((0, 0), (1, 0))
    diff_df = dev.impact_on(prod, "t", ["id"])
    assert rows(diff_df, "id", "change_type") == bag(
        (0, "removed"), (1, "changed"), (2, "added")
    )
    dev.promote_to(prod, "t")
    assert set(Environment(store.reopened(), "prod").read("t").inputFiles()) == set(
        dev.read("t").inputFiles()
    )


def test_restart_builds_only_missing_tables(spark, store):
    def make_steps(store):
        return [
            BuildStep("a", lambda: spark.range(3)),
            BuildStep("b", lambda: store.read("a").filter("id > 0")),
        ]

    with crash_at_commit(2):
        build_missing_tables(store, make_steps(store), "monday")
    reopened_store = store.reopened()
    assert reopened_store.names() == ["a"]
    assert build_missing_tables(
        reopened_store, make_steps(reopened_store), "monday"
    ) == ["b"]
    assert (
        build_missing_tables(reopened_store, make_steps(reopened_store), "monday") == []
    )
    assert build_missing_tables(
        reopened_store, make_steps(reopened_store), "tuesday"
    ) == ["a", "b"]
    assert reopened_store.read("b").count() == 2
