"""User-facing exceptions raised by jobs."""


class FunnelcastError(Exception):
    """Base class for expected failures. The CLI prints these without a stack trace."""


class MissingInputError(FunnelcastError, FileNotFoundError):
    """A required file, table, model or session does not exist."""


class InvalidInput(FunnelcastError, ValueError):
    """An input exists, but its schema, values or size are invalid for the job."""


class QualityGateError(FunnelcastError):
    """A model or data quality check failed."""
