"""Environments that map the same model names to different builds within one store."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tablewright.operators.compare import diff_rows
from tablewright.plans.publish import full_refresh
from tablewright.quality.audits import Audit
from tablewright.sources.store import Store


@dataclass(frozen=True)
class Environment:
    """A namespace such as `prod` or `dev`. Reads fall back to `base` for models not built in this environment."""

    store: Store
    name: str
    base: Self | None = None

    def table(self, model: str) -> str:
        """Return the model's environment-qualified table name."""
        return f"{self.name}.{model}"

    def build(
        self, model: str, rows: DataFrame, audits: Sequence[Audit] = ()
    ) -> DataFrame:
        """Build and audit a model in this environment, leaving all others untouched."""
        return full_refresh(self.store, self.table(model), rows, audits)

    def read(self, model: str) -> DataFrame:
        """Read the model from this environment, falling back to `base`."""
        if self.base is not None and self.table(model) not in self.store:
            return self.base.read(model)
        return self.store.read(self.table(model))

    def impact_on(self, target: Self, model: str, keys: Sequence[str]) -> DataFrame:
        """Return the rows that promoting the model would add, remove or change in `target`; see `diff_rows`."""
        return diff_rows(target.read(model), self.read(model), keys)

    def promote_to(self, target: Self, *models: str) -> None:
        """Atomically point `target` at this environment's audited files for all `models`, without copying data."""
        self.store.commit(
            {target.table(model): self.store[self.table(model)] for model in models}
        )
