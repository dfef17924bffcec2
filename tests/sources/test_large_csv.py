import gzip
import random
from decimal import Decimal

import pytest

from tablewright.errors import DeclarationError, InvalidInputError
from tablewright.sources.large_csv import POSITION_COLUMNS, load_large_csv
from tablewright.sources.seeds import load_seed
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import bag, rows

SCHEMA = "id int, name string, price decimal(6,2)"

# Synthetic values that a reader starting mid-field could mistake for records or for the end of a quoted field.
CSV_LIKE_VALUES = [
    '\n7,"fake",1.00\n8,fake,2.00\n',
    '",1.00\n9,"',
    "id,name,price\n",
    '"\n"\n"',
    "\n" * 40,
]


@pytest.fixture
def load(store, tmp_path):
    def load_text(text, **options):
        (tmp_path / "export.csv").write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
        return load_large_csv(
            store, "export", str(tmp_path / "export.csv"), SCHEMA, **options
        ).drop("file_name")

    return load_text


def make_csv_and_expected_rows(names):
    """Return CSV text with one record per name, and the rows expected from loading it."""
    text, expected = "id,name,price\n", []
    for record_no, name in enumerate(names, start=1):
        expected.append(
            (record_no, 1 + text.count("\n"), -record_no, name or None, Decimal("1.50"))
        )
        field = (
            '"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name
        )
        text += f"{-record_no},{field},1.5\n"
    return text, bag(*expected)


@pytest.mark.parametrize("range_bytes", [None, 997, 1 << 20])
def test_preserves_values_and_positions_of_edge_case_and_csv_like_fields(
    load, range_bytes
):
    text, expected = make_csv_and_expected_rows(
        random.Random(1).sample([*EDGE_CASE_TEXTS[:-1], *CSV_LIKE_VALUES] * 20, 600)
        + EDGE_CASE_TEXTS[-1:]
    )
    assert rows(load(text, range_bytes=range_bytes)) == expected


def test_handles_split_at_any_byte_including_inside_multibyte_characters(load):
    text, expected = make_csv_and_expected_rows(
        ['é"\n📦', "", CSV_LIKE_VALUES[1], "\r\n"]
    )
    assert rows(load(text, range_bytes=1)) == expected


def test_reassembles_records_spanning_arrow_batches_within_a_task(load, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    text, expected = make_csv_and_expected_rows(CSV_LIKE_VALUES * 3)
    assert rows(load(text, range_bytes=200)) == expected


def test_each_file_in_directory_has_its_own_header_and_numbering(store, tmp_path):
    (input_dir := tmp_path / "exports").mkdir()
    (input_dir / "a.csv").write_text('id,name,price\n1,"x\ny",1\n2,z,1\n')
    (input_dir / "b.csv").write_text("id,name,price\n3,w,1\n")
    loaded_df = load_large_csv(store, "export", str(input_dir), SCHEMA, range_bytes=9)
    assert rows(loaded_df, *POSITION_COLUMNS, "id") == bag(
        ("a.csv", 1, 2, 1), ("a.csv", 2, 4, 2), ("b.csv", 1, 2, 3)
    )


def test_handles_bom_and_crlf_and_header_only_file_empties_table(load):
    loaded_df = load('\ufeff"id",name,price\r\n1,"a\r\nb",2\r\n2,c,3')
    assert rows(loaded_df) == bag((1, 2, 1, "a\r\nb", 2), (2, 4, 2, "c", 3))
    assert rows(load("id,name,price\n")) == bag()


# Deliberately malformed file contents, mapped to the expected error pattern.
MALFORMED_CSV_CASES = {
    "": "empty",
    "name,id,price\n1,2,3\n": "header",
    "1,a,1\nid,name,price\n": "header",
    'id,name,price\n1,"a,1\n2,b,2\n': "never closed",
    'id,name,price\n1,a"b,1\n2,c"d,2\n': "malformed record.* line 2 of export.csv",
    'id,name,price\n1,"a"b,1\n': "malformed record",
    "id,name,price\n1,a,1\n\n": "malformed record.* line 3",
    "id,name,price\n1,a,1,x\n": "malformed record",
    b"id,name,price\n1,\xff,1\n": "UTF-8",
    'id,name,price\n1,"a\n\n",1\nx,a,1\n': "'x' breaks the type of id:int on line 5",
    f'id,name,price\n1,"{"a\n" * 40}",1.234\n': "'1.234' breaks the type",
}


@pytest.mark.parametrize("text", MALFORMED_CSV_CASES)
def test_rejects_malformed_file_with_error_location_and_preserves_existing_table(
    load, spark, store, text
):
    store.commit({"export": store.write("export", spark.range(1))})
    with pytest.raises(InvalidInputError, match=MALFORMED_CSV_CASES[text]):
        load(text)
    assert rows(store.reopened().read("export")) == bag((0,))


def test_rejects_unclosed_quote_once_record_exceeds_max_size(load):
    with pytest.raises(InvalidInputError, match="record 2 .* stays open"):
        load(
            'id,name,price\n1,a,1\n2,"b,1\n' + "3,c,1\n" * 200 + '4,d",1\n',
            longest_record=500,
        )


def test_rejects_column_name_that_collides_with_position_column(store):
    with pytest.raises(DeclarationError):
        load_large_csv(store, "export", "unread.csv", "Record_No int")


@pytest.mark.parametrize(
    ("suffix", "task_bytes", "is_split"),
    [("", "1m", False), ("", "1k", True), (".gz", "100", False)],
)
def test_seed_file_is_split_only_when_large_and_splittable(
    store, configure, tmp_path, suffix, task_bytes, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": task_bytes})
    text, expected = make_csv_and_expected_rows(
        [*EDGE_CASE_TEXTS[:-1], *CSV_LIKE_VALUES] * 20
    )
    path = tmp_path / f"delivery.csv{suffix}"
    path.write_bytes(gzip.compress(text.encode()) if suffix else text.encode())
    loaded_df = load_seed(store, "delivery", str(path), SCHEMA)
    assert rows(loaded_df) == bag(*[record[2:] for record in expected])
    assert (len(loaded_df.inputFiles()) > 4) == is_split
