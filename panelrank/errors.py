"""User-facing exceptions that a job raises before writing any output."""


class JobError(Exception):
    """A job cannot run with the inputs or settings it was given."""


class MissingInputError(JobError, FileNotFoundError):
    """A table, dataset or saved artifact does not exist or is empty."""


class MissingColumnError(JobError, ValueError):
    """A table is missing a required column."""


class TooLargeError(JobError):
    """A table exceeds the size limit for collecting it to the driver."""
