"""Exceptions reported to the user as a one-line message instead of a stack trace."""


class HoldfastError(Exception):
    """Base class for errors caused by a job's inputs or settings."""


class MissingInput(HoldfastError):
    """A required table, column or document does not exist."""


class MissingModel(HoldfastError):
    """No model is registered or saved at the expected location."""


class SizeLimitExceeded(HoldfastError):
    """Data that must fit in a single process's memory exceeds its size limit."""
