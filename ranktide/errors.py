"""Exceptions for problems with a job's input or setup, as opposed to bugs in the library."""


class RanktideError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingInputError(RanktideError):
    """The specified config, snapshot or table does not exist."""


class InvalidInputError(RanktideError):
    """An input exists but cannot be parsed or has the wrong schema."""


class OutputConflictError(RanktideError):
    """An output path contains data that the job must not overwrite."""


class SetupError(RanktideError):
    """The Spark session is missing a required setting."""


class UnconvergedFitWarning(UserWarning):
    """Model fitting stopped before the weights converged."""
