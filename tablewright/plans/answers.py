"""Cache responses from an external service so that answered requests are not sent again."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tablewright.operators.services import Service, call_service
from tablewright.sources.store import Store


class ResponseCacheTable:
    """A persistent cache with one response per distinct request, plus a log of failed requests."""

    def __init__(self, store: Store, name: str, service: Service):
        self.store = store
        self.name = name
        self.service = service
        self._failures = f"{name}_failures"

    def answers(self) -> DataFrame:
        """Return the cached requests with their responses and number of `attempts`."""
        return self.store.read(self.name).drop("error")

    def failures(self) -> DataFrame:
        """Return one row per failed request per run, with its `error`."""
        return self.store.read(self._failures)

    def fetch(self, requests: DataFrame, *, stages: int = 4) -> None:
        """Call the service for each distinct uncached request, including those that previously failed.

        Requests are hash-partitioned into `stages` that are committed one at a time, so an interrupted
        run loses at most one stage of calls and the next run resumes from there.
        """
        store, columns = self.store, requests.columns
        uncached_df = (
            requests.subtract(self.answers().select(*columns))
            if self.name in store
            else requests.distinct()
        )
        stage_col = pmod(xxhash64(*columns), lit(stages))
        requests_build = store.write(
            f"{self.name}_requests",
            uncached_df.withColumn("_stage", stage_col),
            partition_by="_stage",
        )
        for stage_id in range(stages):
            stage_build = requests_build.only([stage_id])
            if not stage_build.folders and self.name in store:
                continue
            responses_df = call_service(
                store.read(stage_build).drop("_stage"), self.service
            )
            success_build, failure_build = store.write_split(
                self.name, responses_df, "error IS NULL"
            )
            builds_to_append = {
                self.name: success_build,
                self._failures: failure_build.select(*columns, "attempts", "error"),
            }
            store.append(builds_to_append)
