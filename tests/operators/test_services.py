"""Tests for service calls and the JSON client. The services and URL are fake, and no network requests are made."""

import io
from datetime import date
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest

from tablewright.operators.services import Service, call_service, json_client
from tests.support import bag, rows

URL = "https://directory.example/lookup"


def test_requests_and_responses_are_serialized_as_json_arrays():
    with mock.patch(
        "urllib.request.urlopen", lambda request, timeout: io.BytesIO(request.data)
    ):
        assert json_client(URL)([{"since": date(2024, 1, 2)}]) == [
            {"since": "2024-01-02"}
        ]


@pytest.mark.parametrize(
    ("status", "raised"),
    [
        (None, ConnectionError),
        (429, ConnectionError),
        (503, ConnectionError),
        (403, HTTPError),
    ],
)
def test_only_transient_failures_are_retryable(status, raised):
    error = (
        HTTPError(URL, status, "failed", None, None)
        if status
        else URLError("unreachable")
    )
    with mock.patch("urllib.request.urlopen", side_effect=error), pytest.raises(raised):
        json_client(URL)([{}])


def test_retries_only_failed_requests_and_does_not_retry_permanent_errors(spark):
    def connect():
        responses = [
            [{"size": 5}],
            [TimeoutError("late"), {"size": 6}],
            [PermissionError("no")],
            [TimeoutError("x")] * 3,
        ]
        return lambda requests: [
            responses[request["id"]].pop(0) for request in requests
        ]

    service = Service(connect, "size int", attempts=3, pause_seconds=0, connections=1)
    assert rows(call_service(spark.range(4), service)) == bag(
        (0, 5, 1, None),
        (1, 6, 2, None),
        (2, None, 1, "PermissionError: no"),
        (3, None, 3, "TimeoutError: x"),
    )
