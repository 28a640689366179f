"""Exceptions with actionable messages for the user running a job."""


class TillcastError(Exception):
    """Base class for job failures; the message explains the cause."""


class MissingInputError(TillcastError):
    """A required input table does not exist."""


class MissingModelError(TillcastError):
    """No model has been saved at the given location."""


class InvalidInputError(TillcastError):
    """An input cannot be read, or does not have its declared columns."""


class UnknownDataSetError(TillcastError):
    """The given dataset or table name is not recognised."""


class NoTrainingRowsError(TillcastError):
    """There are no valid rows to train the model on."""
