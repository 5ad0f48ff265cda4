"""Exceptions raised during a migration."""

from __future__ import annotations


class MigrationError(Exception):
    """Base class for all errors explicitly raised by this library."""


class LoadRefused(MigrationError):
    """Raised when a load is rejected before any data is written.

    ``reason`` is a short error code, such as ``invalid_name`` or ``target_exists``. Multi-table
    jobs record the same codes in their reports instead of raising.
    """

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


class VerificationFailed(MigrationError):
    """Raised when the data read back after a write does not match the expected data."""


def verify_row_count(label: str, expected: int, actual: int) -> None:
    """Raise ``VerificationFailed`` if the row counts differ."""
    if expected != actual:
        raise VerificationFailed(f"{label}: expected {expected} rows, found {actual}")
