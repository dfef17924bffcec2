import pytest
from pyspark.sql.functions import avg

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.quality import checks
from tablewright.quality.checks import (
    QualityRule,
    above,
    below,
    record_results,
    run_checks,
)
from tablewright.session import materialize
from tests.support import bag, day, executed_plan, rows


@pytest.fixture
def table(spark):
    records = [
        (1, "12", 10, day(1)),
        (2, "x", 20, day(2)),
        (3, "", None, day(9)),
        (3, None, 30, None),
    ]
    return create_local_df(
        spark, records, "id int, code string, amount int, at timestamp_ntz"
    )


def test_each_metric_computes_expected_value(spark, table):
    reference_df = create_local_df(spark, [(1, 11), (2, 22)], "id int, amount int")
    cases = [
        (checks.filled("code"), 0.75),
        (checks.condition_rate("amount > 10"), 0.5),
        (checks.regex_match_rate("code", "[a-z]*"), 0.5),
        (checks.valid_type_rate("code", "int"), 0.25),
        (checks.distinct_keys("id"), 0.75),
        (checks.key_match_rate(reference_df.union(reference_df), "id"), 0.5),
        (checks.agreement_rate(reference_df, ["id"], "amount", tolerance=1), 0.5),
        (checks.freshness("at", day(2, 1)), 3600),
        (checks.aggregate_metric(avg, "amount"), 20),
    ]
    results_df = run_checks(
        table,
        [
            QualityRule(str(i), "validity", metric)
            for i, (metric, _) in enumerate(cases)
        ],
    )
    assert rows(results_df, "rule_name", "observed") == bag(
        *((str(i), value) for i, (_, value) in enumerate(cases))
    )


def test_fail_takes_precedence_over_warn_and_empty_input_reports_no_data(table):
    metric = checks.filled("code")
    rules = [
        QualityRule("pass", "completeness", metric, warn=below(0.75), fail=above(0.75)),
        QualityRule("warn", "completeness", metric, warn=below(1), fail=below(0.7)),
        QualityRule(
            "fail",
            "completeness",
            metric,
            filter="id = 3",
            warn=below(1),
            fail=below(0.7),
        ),
        QualityRule("no_data", "completeness", metric, filter="id = 9", fail=below(1)),
    ]
    assert rows(run_checks(table, rules), "rule_name", "check_status") == bag(
        *((rule.name,) * 2 for rule in rules)
    )


def test_multiple_rules_share_single_scan(table):
    rules = [
        QualityRule(column, "completeness", checks.filled(column))
        for column in table.columns
    ]
    final_plan = executed_plan(run_checks(materialize(table), rules)).split(
        "Initial Plan"
    )[0]
    assert final_plan.count("FileScan") == 1


def test_rejects_invalid_rules(table):
    with pytest.raises(DeclarationError):
        QualityRule("a", "integrity", checks.filled("id"))
    with pytest.raises(DeclarationError):
        run_checks(table, [QualityRule("a", "validity", checks.filled("id"))] * 2)


def test_record_results_is_idempotent_per_run(table, store):
    results_df = run_checks(
        table, [QualityRule("a", "validity", checks.filled("code"), fail=below(1))]
    )
    for run_at in (day(1), day(2), day(1)):
        assert rows(
            record_results(store.reopened(), "history", results_df, run_at), "run_at"
        ) == bag((run_at,))
    assert rows(store.reopened().read("history"), "run_at", "check_status") == bag(
        (day(1), "fail"), (day(2), "fail")
    )
