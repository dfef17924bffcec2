from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tablewright.frames import create_local_df
from tablewright.sources.formats import FILE_OPTIONS
from tablewright.sources.ports import export, read_port
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import bag, rows

PORTS = list(FILE_OPTIONS)


def test_values_round_trip_through_every_export_format(spark, store):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    amount = Decimal("-9999999999999999.99")
    records = [
        (-1, None, None, None),
        *(
            (i, timestamp, amount, text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
            if text
        ),
    ]
    source_df = create_local_df(
        spark, records, "id int, at timestamp_ntz, amount decimal(18,2), note string"
    )
    export(store, "notes", source_df, PORTS)
    for port in PORTS:
        assert rows(read_port(store, "notes", port, source_df.schema)) == rows(
            source_df
        ), port


def test_reexport_overwrites_all_formats_in_place_or_none_on_failure(spark, store):
    export_paths = export(store, "numbers", spark.range(5), PORTS)

    def read_exports_directly():
        return [
            rows(spark.read.load(path, port, "id long", header=True))
            for port, path in export_paths.items()
        ]

    with pytest.raises(Exception, match="CSV"):
        export(
            store,
            "numbers",
            spark.range(2).selectExpr("id", "array(id) AS unfit_for_csv"),
            PORTS,
        )
    assert read_exports_directly() == [rows(spark.range(5))] * len(PORTS)

    assert export(store.reopened(), "numbers", spark.range(7, 9), PORTS) == export_paths
    assert read_exports_directly() == [bag((7,), (8,))] * len(PORTS)
    (backup_path,) = Path(store.root.path).glob("exports/numbers/*/former/parquet")
    assert spark.read.parquet(str(backup_path)).count() == 5
