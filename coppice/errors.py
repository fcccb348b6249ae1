"""Errors that are safe to publish: they include an error code and field name, but never request or table values."""

INVALID_PAYLOAD = "INVALID_PAYLOAD"
UNSUPPORTED_PROTOCOL_VERSION = "UNSUPPORTED_PROTOCOL_VERSION"


class JobError(ValueError):
    """A rejected request or job failure with one of the protocol's public error codes."""

    def __init__(self, code: str, message: str):
        super().__init__(code, message)
        self.code = code
        self.message = message

    def __str__(self) -> str:
        return f"{self.code}: {self.message}"


def require(condition: object, message: str, code: str = INVALID_PAYLOAD) -> None:
    """Raise a ``JobError`` if ``condition`` is falsy."""
    if not condition:
        raise JobError(code, message)
