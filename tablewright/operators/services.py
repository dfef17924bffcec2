"""Call an outside service from the executors, in batches and with retries."""

import json
import time
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError, URLError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.frames import as_schema
from tablewright.operators.python_models import (
    ArrowModel,
    Batches,
    apply_arrow_model,
    append_arrays,
)

Client = Callable[[Sequence[Mapping]], Sequence[Mapping | Exception]]
"""Takes a list of requests and gives for each, in order, its answer or the error that it alone met."""


@dataclass(frozen=True)
class Service:
    """How to call a service. `connect` runs once in each task, and `answer` declares the reply as DDL.

    `connections` limits the tasks that call at the same time. Only the `transient` errors are retried,
    with a pause that doubles each time. Any other error that a request is given is recorded as its outcome;
    one that the client raises is a fault in the job and fails it.
    """

    connect: Callable[[], Client]
    answer: str
    batch_size: int = 100
    attempts: int = 3
    pause_seconds: float = 0.5
    connections: int = 8
    transient: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)


def json_client(url: str, timeout_seconds: float = 30) -> Client:
    """A client that posts its requests as a JSON list and expects a list of answers.

    Being unreachable, overloaded or broken counts as a `ConnectionError`; refusing a request does not.
    """

    def post(requests: Sequence[Mapping]) -> Sequence[Mapping]:
        body = json.dumps(list(requests), default=str).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return json.load(response)
        except URLError as error:
            refused = (
                isinstance(error, HTTPError)
                and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
            )
            if refused and error.code != HTTPStatus.TOO_MANY_REQUESTS:
                raise
            raise ConnectionError(str(error)) from error

    return post


def call_service(requests: DataFrame, service: Service) -> DataFrame:
    """Add the service's answer to each request, with `attempts` and the last `error` if all failed.

    A task that is lost is run again, so calls must be safe to repeat. Write the result before using it.
    """
    added = as_schema(f"{service.answer}, attempts int, error string")
    return apply_arrow_model(
        requests.repartition(service.connections),
        _make_service_caller(service, to_arrow_schema(added)),
        StructType([*requests.schema, *added]),
    )


def _make_service_caller(service: Service, added: pa.Schema) -> ArrowModel:
    def call(batches: Batches) -> Batches:
        client = service.connect()
        for batch in batches:
            requests, answers = batch.to_pylist(), []
            for start in range(0, len(requests), service.batch_size):
                answers += _call_with_retries(
                    client, requests[start : start + service.batch_size], service
                )
            replies = pa.RecordBatch.from_pylist(answers, added)
            yield append_arrays(batch, {name: replies[name] for name in added.names})

    return call


def _call_with_retries(
    client: Client, requests: Sequence[Mapping], service: Service
) -> list[dict]:
    """The outcome of each request. Only those that met a transient error are sent again."""
    outcomes, waiting = {}, range(len(requests))
    for attempt in range(1, service.attempts + 1):
        try:
            replies = dict(
                zip(waiting, client([requests[at] for at in waiting]), strict=True)
            )
        except service.transient as error:
            replies = dict.fromkeys(waiting, error)
        for at, reply in replies.items():
            outcome = (
                {"error": f"{type(reply).__name__}: {reply}"}
                if isinstance(reply, Exception)
                else reply
            )
            outcomes[at] = {**outcome, "attempts": attempt}
        waiting = [
            at for at, reply in replies.items() if isinstance(reply, service.transient)
        ]
        if not waiting or attempt == service.attempts:
            break
        time.sleep(service.pause_seconds * 2 ** (attempt - 1))
    return list(outcomes.values())
