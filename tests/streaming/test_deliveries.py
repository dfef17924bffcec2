import pytest

from tablewright.quality import audits
from tablewright.quality.checks import QualityRule, below, filled
from tablewright.streaming.deliveries import DeliveryValidator
from tablewright.streaming.streams import run_available_now
from tablewright.streaming.tables import for_each_named_batch
from tests.support import SimulatedCrash, bag, rows


@pytest.fixture
def inbox(inbox_of):
    return inbox_of("delivery int, id int, plan string")


@pytest.fixture
def gate(store):
    """Return a factory that builds a DeliveryValidator on a reopened store, simulating a job restart."""
    rule = QualityRule("plan_present", "completeness", filled("plan"), fail=below(1))
    return lambda: DeliveryValidator(
        store.reopened(), "t", "delivery", [audits.unique_values("id")], [rule]
    )


def test_deliveries_are_validated_independently_and_batch_replay_is_idempotent(
    inbox, gate
):
    def admit_then_crash(batch_df, batch_id):
        gate().admit(batch_df, batch_id)
        raise SimulatedCrash("crashed after the commit")

    inbox.deliver((1, 7, None), (2, 7, "pro"), (2, 7, "pro"), (None, 7, "pro"))
    with pytest.raises(Exception, match="crashed after the commit"):
        run_available_now(
            for_each_named_batch(inbox.stream(), admit_then_crash, inbox.checkpoint)
        )
    inbox.deliver((3, 7, "pro"))
    run_available_now(
        for_each_named_batch(inbox.stream(), gate().admit, inbox.checkpoint)
    )

    validator = gate()
    assert rows(validator.published(), "delivery") == bag((1,), (None,), (3,))
    assert rows(validator.quarantine(), "delivery") == bag((2,), (2,))
    assert rows(validator.verdicts(), "delivery", "passed") == bag(
        (1, True), (2, False), (None, True), (3, True)
    )
    assert rows(validator.checks(), "delivery", "check_status") == bag(
        (1, "fail"), (2, "pass"), (None, "pass"), (3, "pass")
    )


def test_corrected_delivery_is_published_and_published_delivery_is_not_duplicated(
    inbox, gate
):
    for batch in (
        [(1, 7, "pro"), (2, 7, "pro"), (2, 7, "pro")],
        [(1, 8, "pro"), (2, 7, "pro")],
    ):
        inbox.deliver(*batch)
        run_available_now(
            for_each_named_batch(inbox.stream(), gate().admit, inbox.checkpoint)
        )

    assert rows(gate().published(), "delivery", "id") == bag((1, 7), (2, 7))
    assert rows(gate().quarantine(), "delivery", "id") == bag((2, 7), (2, 7), (1, 8))
    assert rows(gate().verdicts(), "batch_no", "delivery", "outcome") == bag(
        (1, 1, "published"), (1, 2, "blocked"), (2, 1, "repeated"), (2, 2, "published")
    )
    assert rows(gate().standing_verdicts(), "delivery", "batch_no") == bag(
        (1, 1), (2, 2)
    )
