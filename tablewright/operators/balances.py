"""Compute a running balance with a limit, where each approval depends on all earlier ones.

A row is approved if the balance plus its amount stays within the limit. Only approved rows change the
balance, which is floored at zero. If a key's total charges (positive amounts) fit within its limit, every
row is approved and the balance is a window function. No window function can express the remaining
over-limit keys, so only their rows are replayed in Python, in order and one Arrow batch at a time.

A hot over-limit key is split into slices that are replayed in parallel from their opening balances:

1. Bound each slice's opening balance using sums over the preceding slices.
2. Prune each slice to the rows whose decision varies within those bounds. These occur only while the
   balance is near the limit, so most rows are dropped.
3. Replay only the key's remaining rows to get the exact opening balances.
"""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from tablewright.operators.joins import enrich
from tablewright.operators.python_models import (
    GROUP_END,
    GROUP_START,
    Batches,
    ordered_model,
    append_arrays,
)
from tablewright.operators.slices import SLICE_COLUMN, SkewSlices
from tablewright.operators.windows import floored_running_sum, apply_window_over_slices
from tablewright.session import materialize

_BALANCE_PRECISION = 30


def with_limited_balance(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    amount: str,
    limit: str,
    scale: int = 2,
) -> DataFrame:
    """Add `approved` and the `balance` after each row, starting every key at zero.

    Rows with a null amount are skipped and get a null `approved`. The limit must be constant per key, and
    null means unlimited. Amounts and limits have at most `scale` decimal places. `df` is evaluated once.
    """
    minor_unit_columns = {
        "_amount": zeroifnull(amount) * 10**scale,
        "_limit": col(limit) * 10**scale,
    }
    rows = materialize(
        df.withColumns(
            {name: column.cast("bigint") for name, column in minor_unit_columns.items()}
        )
    )
    decimal_amount = col("_amount").cast("decimal(20,0)")

    rows = rows.withColumn("_key", struct(*keys, "_limit"))
    charge_totals = rows.groupBy("_key").agg(
        F.sum(_clamp_non_negative(decimal_amount)).alias("_claimed")
    )
    over_limit_keys = materialize(
        charge_totals.filter("_claimed > _key._limit").select("_key")
    )
    within_limit_rows, over_limit_rows = (
        enrich(rows, over_limit_keys, "_key", how=how).drop("_key")
        for how in ("left_anti", "left_semi")
    )

    slices = SkewSlices(rows, keys, order_by)
    within_limit_balances = apply_window_over_slices(
        within_limit_rows, slices, {"_balance": floored_running_sum(decimal_amount)}
    )
    decisions = _replay_balances(over_limit_rows, slices)
    decisions = decisions.unionByName(
        within_limit_balances.withColumn("approved", lit(True))
    )
    balance = col("_balance").cast(DecimalType(_BALANCE_PRECISION, 0)) * lit(
        Decimal(1).scaleb(-scale)
    )
    return decisions.select(
        *df.columns,
        when(isnotnull(amount), col("approved")).alias("approved"),
        balance.cast(DecimalType(_BALANCE_PRECISION, scale)).alias("balance"),
    )


def _replay_balances(rows: DataFrame, slices: SkewSlices) -> DataFrame:
    """Add `_balance` and `approved` by applying the approval rule to each row in order."""
    keys, order_by = slices.keys, slices.order_by
    with_opening = slices.number(rows).withColumn("_opening", lit(0))
    if slices.any_cut:
        sliced_rows = slices.cut_rows(
            rows.select(*keys, *order_by, "_amount", "_limit")
        )
        with_bounds = slices.attach(
            sliced_rows, _compute_opening_bounds(sliced_rows, slices)
        )
        pruned_rows = ordered_model(
            with_bounds,
            _prune_decided_rows,
            _extend_schema(with_bounds, "_shift", "_floor"),
            slices.grain,
            order_by,
        )
        opening_balances = ordered_model(
            pruned_rows,
            _compute_opening_balances,
            _extend_schema(pruned_rows, "_opening"),
            keys,
            order_by,
        )
        with_opening = slices.attach(
            slices.number(rows), opening_balances.select(*slices.grain, "_opening")
        )
    schema = _extend_schema(with_opening, "_balance").add("approved", "boolean")
    return ordered_model(
        with_opening, _replay_slices, schema, slices.grain, order_by
    ).select(*rows.columns, "_balance", "approved")


def _apply_transaction(
    balance: int, amount: int, limit: int | None
) -> tuple[bool, int]:
    """Return whether the transaction is approved and the resulting balance."""
    new_balance = balance + amount
    if limit is not None and new_balance > limit:
        return False, balance
    return True, max(new_balance, 0)


def _replay_slices(batches: Batches) -> Batches:
    """Replay each slice from its opening balance."""
    balance = 0
    for batch in batches:
        decisions, balances = [], []
        for is_group_start, opening_balance, amount, limit in _rows(
            batch, GROUP_START, "_opening", "_amount", "_limit"
        ):
            approved, balance = _apply_transaction(
                int(opening_balance or 0) if is_group_start else balance, amount, limit
            )
            decisions.append(approved)
            balances.append(balance)
        yield _build_output_batch(
            batch,
            _balance=_to_wide_int_array(balances),
            approved=pa.array(decisions, pa.bool_()),
        )


def _compute_opening_bounds(sliced_rows: DataFrame, slices: SkewSlices) -> DataFrame:
    """Compute `_low` and `_high` bounds on each slice's opening balance.

    The balance is at most the sum of all earlier charges. A slice with no declines adds at least its net
    amount. A slice with a decline was within one charge of the limit at that point, and has since dropped
    by at most its refunds.
    """
    eligible_amount = expr("IF(_amount > _limit, 0, _amount)").cast("decimal(20,0)")
    totals = sliced_rows.groupBy(*slices.grain, "_limit").agg(
        F.sum(_clamp_non_negative(eligible_amount)).alias("_claims"),
        F.sum(_clamp_non_negative(-eligible_amount)).alias("_refunds"),
        F.max(_clamp_non_negative(eligible_amount)).alias("_largest"),
    )
    slice_window = Window.partitionBy(*slices.keys).orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    net_amount = col("_claims") - col("_refunds")
    totals = totals.withColumn(
        "_most_refused",
        F.sum(net_amount).over(slice_window) - expr("_limit - _largest - _refunds"),
    )
    low = F.sum(net_amount).over(preceding_window) - _clamp_non_negative(
        F.max("_most_refused").over(preceding_window)
    )
    high = least(zeroifnull(F.sum("_claims").over(preceding_window)), "_limit")
    return totals.select(
        *slices.grain,
        _clamp_non_negative(low).alias("_low"),
        _clamp_non_negative(high).alias("_high"),
    )


def _clamp_non_negative(number: Column) -> Column:
    """Replace negative and null values with zero."""
    return greatest(number, lit(0))


def _prune_decided_rows(batches: Batches) -> Batches:
    """Keep each slice's last row and the rows whose decision depends on its opening balance.

    The balance is bounded by `low` and `high`. A row declined even at `low` is a no-op. Consecutive rows
    approved even at `high` collapse to `max(balance + shift, floor)`, which is stored on the next kept row.
    """
    low = high = shift = floor = 0
    for batch in batches:
        kept_indices, shifts, floors = [], [], []
        for i, (is_group_start, is_group_end, amount, limit) in enumerate(
            _rows(batch, GROUP_START, GROUP_END, "_amount", "_limit")
        ):
            limit = math.inf if limit is None else limit
            if is_group_start:
                low, high = (
                    int(batch[bound][i].as_py()) for bound in ("_low", "_high")
                )
            may_approve = low + amount <= limit
            may_decline = high + amount > limit
            if is_group_end or (may_approve and may_decline):
                kept_indices.append(i)
                shifts.append(shift)
                floors.append(floor)
                low = min(low + amount, limit - amount + 1)
                high = limit
                shift = 0
                floor = 0
            elif may_approve:
                low = max(low + amount, 0)
                high = max(high + amount, 0)
                shift = shift + amount
                floor = max(floor + amount, 0)
        yield _build_output_batch(
            batch.take(pa.array(kept_indices, pa.int64())),
            _shift=_to_wide_int_array(shifts),
            _floor=_to_wide_int_array(floors),
        )


def _compute_opening_balances(batches: Batches) -> Batches:
    """Replay each key's pruned rows and emit the first row of each slice with its opening balance."""
    balance, current_slice = 0, None
    for batch in batches:
        first_row_indices, opening_balances = [], []
        rows = _rows(
            batch, GROUP_START, SLICE_COLUMN, "_shift", "_floor", "_amount", "_limit"
        )
        for i, (is_group_start, slice_id, shift, floor, amount, limit) in enumerate(
            rows
        ):
            if is_group_start:
                balance = 0
            if is_group_start or slice_id != current_slice:
                current_slice = slice_id
                first_row_indices.append(i)
                opening_balances.append(balance)
            _, balance = _apply_transaction(
                max(balance + int(shift), int(floor)), amount, limit
            )
        yield _build_output_batch(
            batch.take(pa.array(first_row_indices, pa.int64())),
            _opening=_to_wide_int_array(opening_balances),
        )


def _extend_schema(df: DataFrame, *decimal_columns: str) -> StructType:
    new_fields = [
        StructField(name, DecimalType(_BALANCE_PRECISION, 0))
        for name in decimal_columns
    ]
    return StructType([*df.schema, *new_fields])


def _to_wide_int_array(numbers: Sequence[int]) -> pa.Array:
    """Convert integers to an Arrow decimal array, including values that overflow int64."""
    dtype = pa.decimal128(_BALANCE_PRECISION, 0)
    try:
        return pa.array(numbers, pa.int64()).cast(dtype)
    except OverflowError:
        return pa.array(numbers, dtype)


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_pandas(integer_object_nulls=True).tolist() for name in names),
        strict=True,
    )


def _build_output_batch(batch: pa.RecordBatch, **arrays: pa.Array) -> pa.RecordBatch:
    return append_arrays(batch.drop_columns([GROUP_START, GROUP_END]), arrays)
