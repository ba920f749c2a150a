"""Exceptions that a scheduler should treat as a failed run."""


class TallyhouseError(RuntimeError):
    """Base class for errors raised explicitly by jobs."""


class MissingDataError(TallyhouseError):
    """Required input data is not yet available."""


class DataCheckError(TallyhouseError):
    """A result failed a data quality check and was not passed downstream."""


class SettingsError(TallyhouseError, ValueError):
    """A job received invalid settings. Not retryable."""
