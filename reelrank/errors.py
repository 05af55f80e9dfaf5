"""Exception types that callers can catch and handle individually."""


class MissingInputError(FileNotFoundError):
    """A required input does not exist."""


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class EmptyDataError(ValueError):
    """A step has no rows to process."""


class LeakageError(ValueError):
    """A user's chronological splits overlap: an earlier split ends after a later one begins."""


class ExportError(RuntimeError):
    """A database table's contents do not match the exported data."""


class UnknownMetricError(LookupError):
    """No metric was recorded under the requested name."""


class NonNumericMetricError(ValueError):
    """The requested metric has a non-numeric value in the latest run."""
