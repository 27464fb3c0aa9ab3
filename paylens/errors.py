"""Custom exceptions raised by paylens jobs."""


class InputError(ValueError):
    """Raised when an input cannot be loaded."""


class NotFittedError(RuntimeError):
    """Raised when a model is used before it has been trained."""
