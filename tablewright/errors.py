"""Custom exceptions raised by the library."""

from collections.abc import Mapping


class TablewrightError(Exception):
    """Base class for all tablewright exceptions."""


class DeclarationError(TablewrightError, ValueError):
    """A model, rule, audit or request has an invalid definition."""


class SchemaMismatchError(TablewrightError):
    """The data's columns or types do not match the declared schema."""


class InvalidInputError(TablewrightError):
    """A file or batch contains values that are invalid for the target table."""


class TableNotFoundError(TablewrightError, LookupError):
    """No table has been published under the given name."""


class CommitConflictError(TablewrightError):
    """A concurrent writer committed to the store first. Reopen the store and retry."""


class AuditFailedError(TablewrightError):
    """A blocking audit found violations, so nothing was published."""

    def __init__(self, failures: Mapping[tuple[str, str], int]):
        self.failures = dict(failures)
        details = "; ".join(
            f"{table}: {audit} ({count})"
            for (table, audit), count in sorted(failures.items())
        )
        super().__init__(f"blocking audits found violations: {details}")
