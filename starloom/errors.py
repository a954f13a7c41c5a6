"""Base exception for jobs that reject their input."""


class StarloomError(Exception):
    """Raised when a job is rejected for a reason the operator can fix. Nothing is published."""
