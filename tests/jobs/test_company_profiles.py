from tablewright.frames import create_local_df
from tablewright.jobs.models import customers as customer_jobs
from tablewright.jobs.models.customers import (
    publish_company_profiles,
    with_company_profile,
)
from tablewright.jobs.raw import RawTables
from tablewright.operators.services import Service
from tests.support import bag, rows


def fake_directory(unreachable=None):
    """Create a fake company directory service that returns the domain length as the employee count."""

    def look_up(requests):
        if requests[0]["domain"] == unreachable:
            raise TimeoutError
        return [{"employees": len(requests[0]["domain"])}]

    return Service(
        lambda: look_up, "employees int", batch_size=1, pause_seconds=0, connections=2
    )


def test_keeps_all_customers_and_retries_pending_lookups_on_next_run(spark, store):
    # The email addresses are synthetic.
    emails = ["a@one.example", "b@ONE.example ", "c@three.example", "broken", None]
    customers_df = create_local_df(
        spark, enumerate(emails), "customer_id int, email string"
    )
    resolved_rows = bag(
        (0, 11, "answered"),
        (1, 11, "answered"),
        (3, None, "no_domain"),
        (4, None, "no_domain"),
    )

    def enrich(service):
        return rows(
            with_company_profile(customers_df, service, store.reopened(), 2),
            "customer_id",
            "employees",
            "lookup",
        )

    assert enrich(fake_directory(unreachable="three.example")) == resolved_rows + bag(
        (2, None, "pending")
    )
    assert enrich(fake_directory(unreachable="one.example")) == resolved_rows + bag(
        (2, 13, "answered")
    )


def test_publishes_profiles_from_given_directory_service(
    spark, store, awkward_tables, monkeypatch
):
    monkeypatch.setattr(
        customer_jobs,
        "json_client",
        lambda url: lambda requests: [{"sector": url}] * len(requests),
    )
    raw = RawTables(spark, awkward_tables)
    published_df = publish_company_profiles(
        raw, store, "made-up directory", connections=2
    )
    assert rows(published_df, "customer_id") == rows(raw.customers(), "customer_id")
    assert set(rows(published_df, "lookup", "sector")) == {
        ("answered", "made-up directory"),
        ("no_domain", None),
    }
