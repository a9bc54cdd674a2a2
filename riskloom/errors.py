"""User-facing exceptions. The CLI prints them without a traceback."""


class RiskloomError(Exception):
    """Base class for riskloom exceptions."""


class MissingInputError(RiskloomError, FileNotFoundError):
    """A required file, table, column or saved stage does not exist."""


class OutputConflictError(RiskloomError):
    """Writing the output would overwrite the job's input or corrupt unrelated files."""


class InsufficientTrainingDataError(RiskloomError):
    """The training data is missing a label class, or no feature is predictive enough to use."""


class TooManyRowsError(RiskloomError):
    """A table that is expected to be small is too large to collect to the driver."""


class MalformedInputError(RiskloomError):
    """An input cannot be parsed without risking dropped or corrupted rows."""
