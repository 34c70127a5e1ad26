"""Exceptions raised by jobs.  Messages never carry record values."""


class GateError(ValueError):
    """The source failed a data-quality rule; the message is the rule's message."""

    def __init__(self, message: str, position: int | None = None):
        super().__init__(message)
        self.position = position


class GuardError(RuntimeError):
    """A mutation's expected row count did not hold, so nothing was changed."""


class ModeError(ValueError):
    """A job was asked to run in a load mode it does not support."""


class SchemaDriftError(RuntimeError):
    """A discovered source schema does not match the expected contract."""


class BatchRejected(RuntimeError):
    """A batch broke a table constraint and was not appended."""


class RerunError(RuntimeError):
    """A phase of the rerun proof did not behave as it must; the message names the phase."""
