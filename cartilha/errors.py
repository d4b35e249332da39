"""Exceptions for data problems, as opposed to code or cluster failures."""


class CheckFailed(RuntimeError):
    """Raised when data violates a blocking quality rule."""
