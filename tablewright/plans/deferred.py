"""Tables whose rows depend on late-arriving data: completed rows are persisted and the rest are retried."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.functions.expressions import Expression
from tablewright.session import materialize
from tablewright.sources.store import Store


class DeferredRowsTable:
    """An append-only table of completed rows, paired with a retry table of deferred rows in their original form.

    `succeeded` is the predicate that marks a processed row as complete. Both tables are committed atomically,
    so each key is in exactly one of them.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], succeeded: Expression
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.succeeded = succeeded
        self._deferred = f"{name}_deferred"

    def finished(self) -> DataFrame:
        """Return the completed rows from all runs."""
        return self.store.read(self.name)

    def deferred(self) -> DataFrame:
        """Return the rows that the next run will retry."""
        return self.store.read(self._deferred)

    def run(
        self,
        transform: Callable[[DataFrame], DataFrame],
        arrivals: DataFrame | None = None,
    ) -> None:
        """Apply `transform` to add columns to the deferred rows and any `arrivals` whose key is not yet complete.

        An incoming row replaces the deferred row with the same key, so a correction can unblock a failing row.
        """
        pending_df = self._waiting(arrivals)
        finished_build, deferred_build = self.store.write_split(
            self.name, transform(pending_df), self.succeeded
        )
        self.store.commit(
            {
                self.name: self.store.appended(self.name, finished_build),
                self._deferred: deferred_build.select(*pending_df.columns),
            }
        )

    def _waiting(self, arrivals: DataFrame | None) -> DataFrame:
        if arrivals is None:
            return self.deferred()
        if self.name not in self.store:
            return arrivals
        arrivals = materialize(arrivals)
        leading_key = col(self.keys[0])
        # Only completed rows within the incoming key range can match, so filter on that range to enable file skipping.
        in_key_range = leading_key.between(
            arrivals.agg(F.min(leading_key)).scalar(),
            arrivals.agg(F.max(leading_key)).scalar(),
        )
        unfinished_df = arrivals.join(
            self.finished().filter(in_key_range), self.keys, "left_anti"
        )
        return unfinished_df.unionByName(
            self.deferred().join(arrivals, self.keys, "left_anti")
        ).select(*arrivals.columns)
