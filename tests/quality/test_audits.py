import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.quality import audits
from tests.support import bag, rows


@pytest.fixture
def table(spark):
    return create_local_df(
        spark,
        [(1, 0.0), (1, 1.0), (2, 1.5), (None, None), (None, None)],
        "id int, rate double",
    )


def test_not_null_reports_null_columns(table):
    assert rows(audits.not_null("id", "rate").violations(table), "null_columns") == bag(
        ("id,rate",), ("id,rate",)
    )


def test_nulls_count_as_duplicates_in_unique_combination_but_not_in_unique_values(
    table,
):
    assert rows(audits.unique_values("id").violations(table)) == bag((1, 2))
    assert rows(audits.unique_combination("id", "rate").violations(table)) == bag(
        (None, None, 2)
    )


def test_accepted_range_bounds_are_inclusive_and_optional(table):
    violations_df = audits.accepted_range({"rate": (1, 1), "id": (None, 1)}).violations(
        table
    )
    assert rows(violations_df, "column_name", "bad_value", "side") == bag(
        ("rate", "0.0", "below"), ("rate", "1.5", "above"), ("id", "2", "above")
    )


def test_forall_passes_rows_where_predicate_is_null(table):
    violations_df = audits.forall(
        {"positive": "rate > 0", "small": "rate < 1 AND id < 2"}
    ).violations(table)
    assert rows(violations_df) == bag(
        (1, 0.0, "positive"), (1, 1.0, "small"), (2, 1.5, "small")
    )


def test_number_of_rows(table):
    assert audits.number_of_rows(5).violations(table).isEmpty()
    assert rows(audits.number_of_rows(6).violations(table)) == bag((5,))
    assert rows(audits.number_of_rows(1).violations(table.limit(0))) == bag((0,))


def test_custom_audit_reads_model_and_other_inputs(spark, table):
    sql = "SELECT * FROM {this_model} WHERE rate > :most AND id IN (SELECT id FROM {watched})"
    audit = audits.custom_audit(
        "watched_rates", sql, {"most": 0.5}, watched=spark.range(2)
    )
    assert rows(audit.violations(table)) == bag((1, 1.0))


@pytest.mark.parametrize(
    ("name", "sql"), [(" ", "{this_model}"), (None, "{this_model}"), ("a", "SELECT 1")]
)
def test_custom_audit_requires_name_and_model_reference(name, sql):
    with pytest.raises(DeclarationError):
        audits.custom_audit(name, sql)


def test_reconciles_totals_for_keys_missing_from_either_side(spark, table):
    model_df = create_local_df(
        spark, [(1, 1.25), (3, 9.0), (None, 0.0)], "id int, summed double"
    )
    audit = audits.matches_source(
        table, ["id"], {"rate": ("summed", "rate")}, tolerance=0.25
    )
    assert rows(audit.violations(model_df)) == bag((2, 0.0, 1.5), (3, 9.0, 0.0))


def test_counts_violations_per_group(table):
    blocking_audits = [
        audits.accepted_range({"rate": (0, 1)}),
        audits.unique_combination("rate"),
    ]
    report_df = audits.count_violations(table, blocking_audits, by=["id"])
    assert rows(report_df) == bag(
        (1, 2, 0, 0, True), (2, 1, 1, 0, False), (None, 2, 0, 1, False)
    )


def test_rejects_duplicate_audit_names(table):
    with pytest.raises(DeclarationError):
        audits.count_violations(table, [audits.not_null("id"), audits.not_null("rate")])
