"""Exceptions raised by spendcast jobs."""


class SpendcastError(Exception):
    """Base class for errors caused by input data or configuration rather than by a bug."""


class InvalidRequestError(SpendcastError):
    """A date, horizon or other parameter is invalid for the job."""


class InsufficientHistoryError(SpendcastError):
    """There are no purchases to train on, or no customers to score."""


class ServingConstraintError(SpendcastError):
    """Rows violate the serving table's key or length constraints."""


class IncompleteLoadError(SpendcastError):
    """The serving table does not contain the rows that were loaded into it."""


class ConfigConflictError(SpendcastError):
    """The configuration of the session or an existing output is incompatible with the job."""
