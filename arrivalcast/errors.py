"""Exceptions reported to the user as error messages instead of Spark stack traces."""


class JobError(Exception):
    """Base class for expected job failures."""


class MissingInputError(JobError):
    """An input path does not exist or cannot be read."""


class StorageError(JobError):
    """No safe output location is available."""


class SchemaError(JobError):
    """A table is missing required columns or has mismatched column types."""


class VerificationError(JobError):
    """A stage violates an invariant that downstream stages rely on."""


class EmptyStageError(JobError):
    """A stage produced no rows."""


class SingularCovarianceError(JobError):
    """A covariance matrix is undefined or singular."""


class ModelError(JobError):
    """A model cannot be fitted or loaded."""


def summarize_error(error: Exception) -> str:
    """Return the exception type and first line of its message, without the stack trace that Spark appends."""
    first_line, _, _ = str(error).partition("\n")
    return f"{type(error).__name__}: {first_line}"
