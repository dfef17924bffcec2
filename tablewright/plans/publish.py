"""Write-audit-publish: rows become visible only after the written data passes every audit."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tablewright.errors import AuditFailedError
from tablewright.frames import quoted, create_local_df, union_all
from tablewright.functions.expressions import explode_records
from tablewright.quality.audits import Audit, count_violations, list_violations
from tablewright.sources.store import Build, Store

VIOLATIONS_TABLE = "audit_violations"

log = logging.getLogger(__name__)


def full_refresh(
    store: Store,
    name: str,
    df: DataFrame,
    audits: Sequence[Audit] = (),
    **write_options,
) -> DataFrame:
    """Rebuild a table, publish it if its audits pass, and read it back. See `Store.write` for `write_options`."""
    publish(store, {name: store.write(name, df, **write_options)}, {name: audits})
    return store.read(name)


def publish(
    store: Store, builds: Mapping[str, Build], audits: Mapping[str, Sequence[Audit]]
) -> None:
    """Publish all builds atomically. Nothing is published if any audit fails."""
    enforce_audits(store, builds, audits)
    store.commit(builds)


def enforce_audits(
    store: Store, builds: Mapping[str, Build], audits: Mapping[str, Sequence[Audit]]
) -> None:
    """Audit all builds in one job. On failure, save the violations and raise `AuditFailedError`."""
    dfs_by_table = {name: store.read(builds[name]) for name in audits if audits[name]}
    if not dfs_by_table:
        return
    report_df = union_all(
        _count_violations_by_audit(name, df, audits[name])
        for name, df in dfs_by_table.items()
    )
    failures = {
        (table, audit): count for table, audit, count in report_df.collect() if count
    }
    if not failures:
        log.info("%s passed all audits", ", ".join(dfs_by_table))
        return
    violation_dfs = [
        _list_table_violations(name, df, failed_audits)
        for name, df in dfs_by_table.items()
        if (
            failed_audits := [
                audit for audit in audits[name] if (name, audit.name) in failures
            ]
        )
    ]
    _save_violations(store, union_all(violation_dfs))
    raise AuditFailedError(failures)


def _count_violations_by_audit(
    name: str, df: DataFrame, audits: Sequence[Audit]
) -> DataFrame:
    records = [
        {"audit": lit(audit.name), "count": col(quoted(audit.name))} for audit in audits
    ]
    return count_violations(df, audits).select(
        lit(name).alias("table"), explode_records(records)
    )


def _list_table_violations(
    name: str, df: DataFrame, audits: Sequence[Audit], by: Sequence[str] = ()
) -> DataFrame:
    return list_violations(df, audits, by).withColumn("table_name", lit(name))


def _save_violations(store: Store, violations_df: DataFrame) -> None:
    build = store.write(
        VIOLATIONS_TABLE, violations_df.withColumn("store_version", lit(store.version))
    )
    store.append({VIOLATIONS_TABLE: build})


def publish_candidates_in_order(
    store: Store, name: str, df: DataFrame, candidate: str, audits: Sequence[Audit]
) -> DataFrame:
    """Partition by the date or integer column `candidate` and try to publish each partition, in order, as the full table.

    A candidate that fails its audits leaves the table unchanged, and later ones are still attempted. All
    candidates are written and audited together, so the number of scans does not grow with their count.

    Returns one `count_violations` row per candidate, plus the `live_candidate` and the `live_rows`
    count that readers of the table see after that attempt.
    """
    build = store.write(name, df, partition_by=candidate)
    report_df = count_violations(store.read(build), audits, by=[candidate])
    audit_results = report_df.orderBy(candidate).take(len(build.partitions))

    failed_audits = [
        audit for audit in audits if any(result[audit.name] for result in audit_results)
    ]
    if failed_audits:
        rejected_build = build.only(
            result[candidate] for result in audit_results if not result.passed
        )
        _save_violations(
            store,
            _list_table_violations(
                name, store.read(rejected_build), failed_audits, [candidate]
            ),
        )

    published_builds = []
    for result in audit_results:
        if result.passed:
            store.commit({name: build.only([result[candidate]])})
        reader = store.reopened()
        published_builds.append(reader[name] if name in reader else build.only([]))

    indexed_results = [
        (*result, attempt) for attempt, result in enumerate(audit_results)
    ]
    attempts_df = create_local_df(
        store.spark,
        indexed_results,
        report_df.schema.toNullable().add("_offer", "integer"),
    )
    return attempts_df.join(
        _summarize_published_builds(store, published_builds or [build], candidate),
        "_offer",
    ).drop("_offer")


def _summarize_published_builds(
    store: Store, published_builds: Sequence[Build], candidate: str
) -> DataFrame:
    """Summarize the table after each publish attempt (`_offer`). Each distinct build is aggregated only once."""
    attempts_by_folders = defaultdict(list)
    for attempt, build in enumerate(published_builds):
        attempts_by_folders[build.folders].append(attempt)
    aggregates = F.max(candidate).alias("live_candidate"), F.count("*").alias(
        "live_rows"
    )
    return union_all(
        store.read(published_builds[attempts[0]])
        .agg(*aggregates)
        .withColumn("_offer", explode(lit(attempts)))
        for attempts in attempts_by_folders.values()
    )
