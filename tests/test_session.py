from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewright.errors import SchemaMismatchError, TablewrightError
from tablewright.frames import as_schema, conform_to_schema, require_schema
from tablewright.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    default_setting,
    materialize,
    materialized,
    get_shared_folder,
)
from tests.support import rows


def test_materialize_truncates_lineage_using_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(50).selectExpr("uuid() AS id"))
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df).total() == 50


def test_materialized_deletes_temporary_files_on_exit(spark):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with materialized(spark.range(5)) as materialized_df:
        assert materialized_df.count() == 5
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_default_setting_keeps_existing_value_and_restores_config_on_exit(
    spark, configure
):
    configure({"example.own": "mine"})
    with default_setting(spark, "example.own", "default"), default_setting(
        spark, "example.unset", "default"
    ):
        assert (spark.conf.get("example.own"), spark.conf.get("example.unset")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("example.own"), spark.conf.get("example.unset", None)) == (
        "mine",
        None,
    )


def test_rejects_cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TablewrightError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_actions_return_results_or_propagate_errors(spark):
    assert run_concurrently(
        spark, {size: spark.range(size).count for size in (1, 2)}
    ) == {1: 1, 2: 2}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(1).count, "broken": lambda: 1 / 0})


def test_schemas_are_compared_by_name_and_type(spark):
    conformed_df = conform_to_schema(
        spark.range(1).selectExpr("id AS `a.b`", "id AS c", "id AS d"),
        "c string, `a.b` int",
    )
    require_schema(conformed_df.schema, as_schema("`a.b` int, c string"), "table")
    with pytest.raises(SchemaMismatchError):
        require_schema(
            conformed_df.schema, as_schema("`a.b` bigint, c string"), "table"
        )
