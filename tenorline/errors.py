"""Exceptions that abort a run."""


class InputError(ValueError):
    """Raised when an input table or run parameter is invalid."""


class GrainError(ValueError):
    """Raised when a lookup join changes the row count, which would double-count amounts."""
