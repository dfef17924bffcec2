"""Tables that hold one current row per key and upsert batches from a change feed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from tablewright.errors import InvalidInputError
from tablewright.frames import require_schema
from tablewright.functions.expressions import any_of
from tablewright.operators.staging import latest
from tablewright.plans.publish import enforce_audits
from tablewright.quality.audits import Audit
from tablewright.sources.store import Build, Store

# `tidy` compacts at this many similarly sized folders, and rewrites the base at this changes-to-base size ratio.
_MAX_CONCURRENT_FOLDERS = 8
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class StagedMerge:
    """A merge that is written but not committed."""

    tables: Mapping[str, Build]
    """The builds to commit to apply the merge."""
    added: DataFrame
    """The inserted and updated rows."""
    replaced: DataFrame
    """The previous values of the version and `recall` columns for the updated rows."""


@dataclass(frozen=True)
class UpsertTable:
    """An upsert target: an incoming row replaces the entire stored row for its key only if its `version` is greater.

    Late, duplicate and replayed rows therefore have no effect. For an unversioned feed, use the
    batch number as the version. `audits` validate the rows that a merge would write.

    The table is merge-on-read, so a merge writes only inserts and updates, however scattered their keys are. Inserts
    are appended to a base table and updates to a changes table. Reads apply the changes to the base, and `compact`
    rewrites the base to include them. Call `tidy` after each merge to run major or minor compaction only when needed.
    """

    store: Store
    name: str
    keys: list[str]
    version: str
    audits: Sequence[Audit] = ()

    @classmethod
    def all_in(cls, store: Store) -> dict[str, Self]:
        """Return all upsert tables in the store, keyed by name."""
        table_configs = filter(
            None, (store.notes(name).get("keyed_table") for name in store.names())
        )
        return {config["name"]: cls(store, **config) for config in table_configs}

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def read(self) -> DataFrame:
        """Return the current row for each key. Spark avoids shuffling the base while the changes table is small."""
        base_df = self.store.read(self._base)
        changes_df = self.store.read(self._changes)
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(latest(changes_df, self.keys, [self.version]))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch. The previous table stays published and readable until the final commit."""
        self.store.commit(self.prepare(batch).tables)

    def prepare(self, batch: DataFrame, recall: Sequence[str] = ()) -> StagedMerge:
        """Write and audit a merge without committing, so the caller can commit it together with other tables.

        Matching against stored rows reads only the key, version and `recall` columns.
        """
        store, in_key_range = self.store, self._vet(batch)
        if self._base in store:
            base = store[self._base]
            changes = store[self._changes]
        else:
            changes = Build(batch.schema.toNullable())
            base = changes.noting(
                keyed_table={
                    "name": self.name,
                    "keys": self.keys,
                    "version": self.version,
                }
            )

        upserts_df = self._newer_rows(
            batch, store.read(base.plus(changes)).filter(in_key_range), recall
        )
        inserts, updates = store.write_split(self.name, upserts_df, "_stored IS NULL")
        replaced_df = store.read(updates).select("_stored.*")
        inserts = inserts.select(*batch.columns)
        updates = updates.select(*batch.columns)
        enforce_audits(
            store, {self.name: inserts.plus(updates)}, {self.name: self.audits}
        )
        tables = {self._base: base.plus(inserts), self._changes: changes.plus(updates)}
        return StagedMerge(tables, store.read(inserts.plus(updates)), replaced_df)

    def compact(self) -> None:
        """Compact the changes into a new base, clustered by key so that later merges can skip most of its files."""
        base = self.store.write(self.name, self.read(), cluster_by=self.keys)
        self.store.commit(
            {
                self._base: base.noting(**self.store.notes(self._base)),
                self._changes: Build(base.schema),
            }
        )

    def tidy(self) -> None:
        """Compact as needed to limit the folder count. The table's rows are unchanged, even if this is interrupted.

        Compaction is size-tiered: the newest folders are merged once there are enough of them and the oldest is no
        larger than the rest combined. Cost therefore scales with batch size rather than table size, and the base
        and changes tables each stay under 8 folders plus one per doubling in size.
        """
        store = self.store
        table_names = (self._changes, self._base)
        if all(
            len(store[name].folders) < _MAX_CONCURRENT_FOLDERS for name in table_names
        ):
            return
        sizes_by_table = {
            name: [store.root.size(f"data/{folder}") for folder in store[name].folders]
            for name in table_names
        }
        if sum(sizes_by_table[self._changes]) >= _COMPACTION_THRESHOLD * sum(
            sizes_by_table[self._base]
        ):
            self.compact()
            return
        for name, folder_sizes in sizes_by_table.items():
            start_indices = [
                i
                for i in range(len(folder_sizes) - _MAX_CONCURRENT_FOLDERS + 1)
                if folder_sizes[i] <= sum(folder_sizes[i + 1 :])
            ]
            if start_indices:
                folders = store[name].folders
                older, newer = (
                    replace(store[name], folders=subset)
                    for subset in (
                        folders[: start_indices[0]],
                        folders[start_indices[0] :],
                    )
                )
                compacted_df = (
                    store.read(newer)
                    if name == self._base
                    else latest(store.read(newer), self.keys, [self.version])
                )
                store.commit(
                    {
                        name: older.plus(
                            store.write(self.name, compacted_df, cluster_by=self.keys)
                        )
                    }
                )

    def _vet(self, batch: DataFrame) -> Column:
        """Validate the batch and return a predicate on its key range for file skipping."""
        required_cols = [*self.keys, self.version]
        leading_key = col(self.keys[0])
        if self._base in self.store:
            require_schema(batch.schema, self.store[self._base].schema, self.name)
        if missing_cols := [
            name for name in required_cols if name not in batch.columns
        ]:
            raise InvalidInputError(f"a batch for {self.name} lacks {missing_cols}")
        invalid_count, min_key, max_key = batch.agg(
            count_if(any_of(map(isnull, required_cols))),
            F.min(leading_key),
            F.max(leading_key),
        ).first()
        if invalid_count:
            raise InvalidInputError(
                f"{invalid_count} rows for {self.name} have a null in {required_cols}"
            )
        return (
            leading_key.between(min_key, max_key)
            if isinstance(min_key, int | str)
            else lit(min_key is not None)
        )

    def _newer_rows(
        self, batch: DataFrame, stored_df: DataFrame, recall: Sequence[str]
    ) -> DataFrame:
        """Return the latest batch row for each new or updated key, with any replaced row's values in `_stored`."""
        stored_values = struct(*dict.fromkeys([self.version, *recall])).alias("_stored")
        latest_df = latest(batch, self.keys, [self.version])
        # The semi-join lets Spark broadcast a small batch's keys instead of shuffling the stored table.
        matched_df = stored_df.join(
            batch.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        joined_df = latest_df.join(
            latest(matched_df, self.keys, [self.version]).select(
                *self.keys, stored_values
            ),
            self.keys,
            "left",
        )
        return joined_df.filter(
            isnull("_stored") | (col(self.version) > col("_stored")[self.version])
        )
