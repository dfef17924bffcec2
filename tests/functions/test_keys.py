import hashlib

from tablewright.frames import create_local_df
from tablewright.functions.keys import hashed_key, padded_key, padded_key_error
from tests.support import bag, rows


def test_hashed_keys_distinguish_nulls_and_field_boundaries(spark):
    parts = [None, "", "null", "-", "a", "ab", "bc", "c", "1:a", "0:"]
    pairs_df = create_local_df(
        spark,
        [(left, right) for left in parts for right in parts],
        "left string, right string",
    )
    keys = [key for (key,) in pairs_df.select(hashed_key("left", "right")).collect()]
    assert len(set(keys)) == len(parts) ** 2
    assert {len(key) for key in keys} == {64}


def test_hashed_keys_are_stable_across_releases(spark):
    key = spark.range(1).select(hashed_key("7", "NULL", "DATE '2024-01-02'")).first()[0]
    assert key == hashlib.sha256(b"1:7-10:2024-01-02").hexdigest()


def test_padded_keys_are_never_truncated(spark):
    widths = {"site": 4, "number": 7}
    parts = [("12", "345"), ("0012", "x 5"), ("12345", "1"), ("", "1"), ("1", None)]
    keys_df = create_local_df(spark, parts, "site string, number string").select(
        padded_key(widths), padded_key_error(widths)
    )
    assert rows(keys_df) == bag(
        ("00120000345", None),
        ("00120000x 5", None),
        (None, "site is too long"),
        (None, "site is empty"),
        (None, "number is null"),
    )
