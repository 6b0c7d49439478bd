"""Exceptions that fail a job to prevent it from publishing invalid results."""


class JobError(Exception):
    """Base class for job failures caused by the data rather than a bug in the code."""


class NoDataError(JobError):
    """An input is missing or has no usable rows."""


class IncompleteMartsError(JobError):
    """Marts were requested before their rebuild completed."""


class ReconciliationError(JobError):
    """The written marts are inconsistent with each other or with the transactions."""
