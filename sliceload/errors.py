"""Errors raised by the library."""


class RequestRejected(ValueError):
    """The request was rejected before any target was modified; ``code`` gives the reason."""

    code = "BAD_REQUEST"


class BadSource(RequestRejected):
    code = "BAD_SOURCE"


class BadTarget(RequestRejected):
    code = "BAD_TARGET"


class BadSlices(RequestRejected):
    code = "BAD_SLICES"


class BadColumns(RequestRejected):
    code = "BAD_COLUMNS"


class BadFilter(RequestRejected):
    code = "BAD_FILTER"


class CopyFailed(RuntimeError):
    """One or more slices of a run failed to load."""


class UnknownRun(LookupError):
    """The audit log has no resumable run with the given id."""


class StageMismatch(RuntimeError):
    """The staged data does not match the expected rows, so it was not swapped in."""
