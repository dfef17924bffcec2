import uuid
from dataclasses import replace

import pytest

from tablewright.operators.services import Service
from tablewright.plans.answers import ResponseCacheTable
from tests.support import bag, crash_at_commit, rows


@pytest.fixture
def calls(tmp_path):
    """Return a directory where the fake service writes one marker file per successful request."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def squares(calls_dir, error_type=None):
    """Configure a fake service that squares IDs inside the task and raises `error_type`, if set, every other call."""

    def connect():
        received_batches = []

        def handle_batch(requests):
            received_batches.append(requests)
            if error_type and len(received_batches) % 2:
                raise error_type("no answer")
            for _ in requests:
                (calls_dir / uuid.uuid4().hex).touch()
            return [{"square": request["id"] ** 2} for request in requests]

        return handle_batch

    return Service(
        connect, "square bigint", batch_size=3, pause_seconds=0, connections=2
    )


ALL_SQUARES = bag(*((number, number**2) for number in range(20)))


def test_retries_failed_calls_and_deduplicates_requests(spark, store, calls):
    table = ResponseCacheTable(store, "squares", squares(calls, ConnectionError))
    for size in (10, 20, 20):
        table.fetch(spark.range(size).union(spark.range(size)), stages=2)
    assert rows(table.answers(), "id", "square") == ALL_SQUARES
    assert set(rows(table.answers(), "attempts")) == {(2,)}
    assert len(list(calls.iterdir())) == 20


def test_requests_that_exhaust_attempts_are_logged_and_retried_on_next_fetch(
    spark, store, calls
):
    no_retry_table = ResponseCacheTable(
        store, "squares", replace(squares(calls, TimeoutError), attempts=1)
    )
    no_retry_table.fetch(spark.range(20), stages=1)
    assert set(rows(no_retry_table.failures(), "error")) == {
        ("TimeoutError: no answer",)
    }
    assert no_retry_table.answers().count() + no_retry_table.failures().count() == 20

    table = ResponseCacheTable(store.reopened(), "squares", squares(calls))
    table.fetch(spark.range(20), stages=1)
    assert rows(table.answers(), "id", "square") == ALL_SQUARES


def test_crash_loses_only_responses_of_uncommitted_stage(spark, store, calls):
    with crash_at_commit(3):
        ResponseCacheTable(store, "squares", squares(calls)).fetch(
            spark.range(20), stages=4
        )
    table = ResponseCacheTable(store.reopened(), "squares", squares(calls))
    cached_count = table.answers().count()
    served_count = len(list(calls.iterdir()))
    table.fetch(spark.range(20), stages=4)
    assert rows(table.answers(), "id", "square") == ALL_SQUARES
    assert (
        cached_count > 0
        and len(list(calls.iterdir())) - served_count == 20 - cached_count
    )


def test_non_transient_error_fails_the_job(spark, store, calls):
    with pytest.raises(Exception, match="PermissionError"):
        ResponseCacheTable(store, "squares", squares(calls, PermissionError)).fetch(
            spark.range(3), stages=1
        )
