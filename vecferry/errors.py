"""Exception types raised by vecferry."""

from collections.abc import Iterable


class MigrationError(Exception):
    """Base class for all vecferry exceptions."""


class SelectionError(MigrationError, ValueError):
    """A selection is malformed or references a collection that is missing from the source."""


class PreflightError(MigrationError):
    """Preflight checks failed before anything was written. ``problems`` lists every failure."""

    def __init__(self, problems: Iterable[str]):
        self.problems = list(problems)
        super().__init__("the run was refused: " + "; ".join(self.problems))


class MemoryBudgetError(PreflightError):
    """A load would exceed the memory budget. ``needed_bytes`` is the projected resident total."""

    def __init__(self, needed_bytes: int, budget_bytes: int):
        self.needed_bytes = needed_bytes
        super().__init__(
            [f"{needed_bytes} bytes would be resident, but only {budget_bytes} may"]
        )


class StoreError(MigrationError):
    """A store cannot perform an operation, such as reading a collection that does not exist."""


class VerificationError(MigrationError):
    """Verification found a mismatch between the source and the target."""
