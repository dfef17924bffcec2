"""Validate deliveries as they arrive: publish valid ones, quarantine the rest and log every result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from tablewright.functions.expressions import classify
from tablewright.operators.joins import enrich, with_match_flag
from tablewright.operators.staging import latest
from tablewright.quality.audits import Audit, count_violations
from tablewright.quality.checks import QualityRule, run_checks
from tablewright.sources.store import Store


class DeliveryValidator:
    """Validates each delivery independently. A delivery is the rows that share a value in the `delivery` column.

    All rows of a delivery must arrive in the same micro-batch. Audits are blocking, while rules only report.
    A resubmitted delivery is validated and logged again, so a blocked one can be corrected. Its `outcome`
    is `published`, `blocked`, or `repeated` if it was already published and is now quarantined.
    Output directories are compacted as they accumulate, so a long-running stream does not slow down.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        delivery: str,
        audits: Sequence[Audit],
        rules: Sequence[QualityRule] = (),
    ):
        self.store = store
        self.name = name
        self.delivery = delivery
        self.audits = audits
        self.rules = rules
        self._quarantine = f"{name}_quarantine"
        self._verdicts = f"{name}_verdicts"
        self._checks = f"{name}_checks"

    def published(self) -> DataFrame:
        """Return the rows of the deliveries that passed every audit."""
        return self.store.read(self.name)

    def quarantine(self) -> DataFrame:
        """Return the rows of the quarantined deliveries."""
        return self.store.read(self._quarantine)

    def verdicts(self) -> DataFrame:
        """Return the `count_violations` result for each delivery attempt, with `batch_no` and `outcome`."""
        return self.store.read(self._verdicts)

    def standing_verdicts(self) -> DataFrame:
        """Return one audit result per delivery: the one that published it, or otherwise the latest."""
        return latest(
            self.verdicts(), [self.delivery], ["outcome = 'published'", "batch_no"]
        )

    def checks(self) -> DataFrame:
        """Return the `run_checks` result for each delivery attempt and rule, with `batch_no`."""
        return self.store.read(self._checks)

    def admit(self, batch_df: DataFrame, batch_id: str) -> None:
        """Validate a batch's deliveries and commit all outputs atomically. Replaying the last batch is a no-op."""
        store = self.store
        group_cols = [self.delivery]
        last_batch = self.store.notes(self._verdicts)
        if batch_id == last_batch.get("batch_id"):
            return
        batch_no = last_batch.get("batch_no", 0) + 1
        reports = {
            self._verdicts: self._with_outcomes(
                count_violations(batch_df, self.audits, group_cols)
            )
        }
        if self.rules:
            reports[self._checks] = run_checks(batch_df, self.rules, group_cols)
        report_builds = store.write_all(
            {
                name: df.withColumn("batch_no", lit(batch_no))
                for name, df in reports.items()
            }
        )
        report_builds[self._verdicts] = report_builds[self._verdicts].noting(
            batch_id=batch_id, batch_no=batch_no
        )

        outcomes_df = self._keyed(store.read(report_builds[self._verdicts])).selectExpr(
            "_delivery", "outcome AS _outcome"
        )
        audited_df = enrich(
            self._keyed(batch_df), outcomes_df, "_delivery", how="inner"
        )
        split_builds = store.write_split(
            self.name, audited_df, "_outcome = 'published'"
        )
        published, quarantined = (
            build.select(*batch_df.columns) for build in split_builds
        )
        builds = {**report_builds, self.name: published, self._quarantine: quarantined}
        store.append(builds)
        for name in builds:
            store.merge_appends(name)

    def _with_outcomes(self, results_df: DataFrame) -> DataFrame:
        outcome = classify(
            [("repeated", "_was_published"), ("published", "passed")], default="blocked"
        )
        flagged_df = results_df.withColumn("_was_published", lit(False))
        if self._verdicts in self.store:
            published_df = self._keyed(self.verdicts().filter("outcome = 'published'"))
            flagged_df = with_match_flag(
                self._keyed(results_df), published_df, "_delivery", "_was_published"
            )
        return flagged_df.withColumn("outcome", outcome).drop(
            "_delivery", "_was_published"
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add a null-safe struct join key, so rows with a null delivery are validated like any others."""
        return df.withColumn("_delivery", struct(self.delivery))
