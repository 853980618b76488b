"""Exceptions that callers or schedulers are expected to handle."""


class LedgerloomError(Exception):
    """Base class for all errors raised explicitly by the library."""


class InvalidRequest(LedgerloomError, ValueError):
    """An argument refers to something that doesn't exist or isn't allowed."""


class CheckFailed(LedgerloomError):
    """A data quality check failed."""


class CommitConflict(LedgerloomError):
    """A concurrent writer modified data this job depends on. Nothing was committed, so the job is safe to retry."""
