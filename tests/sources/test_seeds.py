from decimal import Decimal

import pytest

from tablewright.errors import InvalidInputError
from tablewright.sources.seeds import load_seed
from tests.support import bag, rows

SCHEMA = "id int, name string, price decimal(6,2)"


@pytest.fixture(params=["1m", "12"], ids=["whole", "split"])
def load(request, store, tmp_path, configure):
    """Return a function that loads CSV text as a seed, parametrized to read it in one task or in many small splits."""

    def load_text(text):
        (tmp_path / "seed.csv").write_bytes(text.encode())
        configure({"spark.sql.files.maxPartitionBytes": request.param})
        try:
            return load_seed(store, "seed", str(tmp_path / "seed.csv"), SCHEMA)
        finally:
            configure({"spark.sql.files.maxPartitionBytes": "1m"})

    return load_text


def test_preserves_values_and_applies_declared_schema(load):
    loaded_df = load('id,name,price\n1," a,""b""\n\\é ",1.5\n2,007,\n3,"",2\n')
    assert loaded_df.dtypes == [
        ("id", "int"),
        ("name", "string"),
        ("price", "decimal(6,2)"),
    ]
    assert rows(loaded_df) == bag(
        (1, ' a,"b"\n\\é ', Decimal("1.5")), (2, "007", None), (3, None, 2)
    )


def test_handles_bom_and_crlf(load):
    assert rows(load("\ufeffid,name,price\r\n1,a,2\r\n")) == bag((1, "a", 2))


def test_reload_overwrites_table(load):
    load("id,name,price\n1,a,1\n")
    assert rows(load("id,name,price\n2,b,2\n")) == bag((2, "b", 2))


# These file contents are deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "name,id,price\n1,2,3\n",
        "ID,name,price\n1,a,3\n",
        "id,name\n1,a\n",
        "id,name,price,more\n1,a,1,x\n",
        "1,a,1\n",
        "id,name,price\nx,a,1\n",
        "id,name,price\n1,a,1.234\n",
        "id,name,price\n1,a\n",
        "id,name,price\n1,a,1,x\n",
        'id,name,price\n1,"a"b,1\n',
    ],
)
def test_rejects_malformed_file_and_preserves_existing_table(load, store, text):
    load("id,name,price\n9,kept,9\n")
    with pytest.raises(InvalidInputError):
        load(text)
    assert rows(store.reopened().read("seed")) == bag((9, "kept", 9))
