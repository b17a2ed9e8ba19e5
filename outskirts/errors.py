"""Errors that callers are expected to handle."""


class InputError(ValueError):
    """The input cannot be analysed: it is missing, too small, or holds no usable feature."""


class UnfinishedRunError(RuntimeError):
    """Raised when an output directory does not contain a complete set of reports from a single run."""
