import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tablewright.frames import create_local_df
from tablewright.operators import balances
from tablewright.operators.balances import with_limited_balance
from tablewright.session import materialize
from tests.support import bag, largest_task_share, rows

SCHEMA = "id int, key string, amount decimal(18,2), cap decimal(18,2)"


def reference_balances(claims):
    balance_by_key = defaultdict(Decimal)
    for claim_id, key, amount, cap in claims:
        approved = (
            None
            if amount is None
            else cap is None or balance_by_key[key] + amount <= cap
        )
        if approved:
            balance_by_key[key] = max(balance_by_key[key] + amount, 0)
        yield claim_id, approved, balance_by_key[key]


def apply_balance_limit(df):
    return with_limited_balance(
        materialize(df), ["key"], ["id"], amount="amount", limit="cap"
    )


def test_approves_smaller_claim_after_rejection_and_floors_balance_at_zero(spark):
    amounts = [60, 50, 40, None, -500, 100]
    claims = [
        (claim_id, "a", amount and Decimal(amount), Decimal(100))
        for claim_id, amount in enumerate(amounts)
    ]
    assert rows(
        apply_balance_limit(create_local_df(spark, claims, SCHEMA)),
        "id",
        "approved",
        "balance",
    ) == bag(
        (0, True, 60),
        (1, False, 60),
        (2, True, 100),
        (3, None, 100),
        (4, True, 0),
        (5, True, 100),
    )


@pytest.mark.parametrize(
    ("refund_share", "partitions"), [(0.02, 16), (0.2, 64), (0.5, 32)]
)
def test_keys_split_across_partitions_match_sequential_replay(
    spark, configure, refund_share, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        }
    )
    rng = random.Random(partitions)
    caps = {
        "tight": 30,
        "reached late": 4000,
        "never reached": 10**9,
        "zero": 0,
        "negative": -5,
        None: None,
    }

    def make_claim(claim_id):
        key = rng.choice(list(caps))
        amount = Decimal(rng.choice([0, 1, 250, 999, 2000, 10**6])) / 100
        amount = (
            None
            if rng.random() < 0.05
            else -min(amount, 20) if rng.random() < refund_share else amount
        )
        return (
            claim_id,
            key,
            amount and Decimal(amount),
            caps[key] and Decimal(caps[key]),
        )

    claims = [make_claim(claim_id) for claim_id in range(9000)]
    assert rows(
        apply_balance_limit(create_local_df(spark, claims, SCHEMA)),
        "id",
        "approved",
        "balance",
    ) == bag(*reference_balances(claims))


def test_balance_does_not_overflow_at_64_bits(spark):
    claims = [
        (claim_id, "a", Decimal("9999999999999999.99"), None) for claim_id in range(40)
    ]
    assert rows(
        apply_balance_limit(create_local_df(spark, claims, SCHEMA)),
        "id",
        "approved",
        "balance",
    ) == bag(*reference_balances(claims))


@pytest.mark.parametrize(
    ("cap", "expected"),
    [(1000, range(1, 10_000)), (2_000_000, range(1, 10_000)), (10**12, [0])],
)
def test_hot_key_replays_few_rows_sequentially(
    spark, large_cluster, monkeypatch, cap, expected
):
    sequential_dfs = []
    ordered_model = balances.ordered_model

    def ordered_model_spy(df, model, schema, group_by, order_by):
        sequential_dfs.extend([df] if group_by == ["key"] else [])
        return ordered_model(df, model, schema, group_by, order_by)

    monkeypatch.setattr(balances, "ordered_model", ordered_model_spy)
    amount_expr = "IF(id % 200 = 0, -1, 1) * (1 + pmod(hash(id), 99)) AS amount"
    result_df = apply_balance_limit(
        spark.range(100_000).selectExpr(
            "id", "'hot' AS key", amount_expr, f"{cap} AS cap"
        )
    )
    assert largest_task_share(result_df) < 0.12
    assert sum(df.count() for df in sequential_dfs) in expected


def test_only_keys_exceeding_their_limit_are_processed_in_python(spark, monkeypatch):
    replayed_dfs = []
    ordered_model = balances.ordered_model

    def ordered_model_spy(df, *args):
        replayed_dfs.append(df)
        return ordered_model(df, *args)

    monkeypatch.setattr(balances, "ordered_model", ordered_model_spy)
    caps = {"no limit": None, "just enough": Decimal(100), "contested": Decimal(99)}
    entries = [
        (key, Decimal(amount), cap)
        for key, cap in caps.items()
        for amount in (-5, 60, 40, -500)
    ]
    claims = [(claim_id, *entry) for claim_id, entry in enumerate(entries)]
    assert rows(
        apply_balance_limit(create_local_df(spark, claims, SCHEMA)),
        "id",
        "approved",
        "balance",
    ) == bag(*reference_balances(claims))
    assert {key for df in replayed_dfs for key in rows(df, "key")} == {("contested",)}
