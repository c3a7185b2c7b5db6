"""SQLSTATE codes for rejected rows, and the exception raised when a single request is rejected."""

DATA_EXCEPTION = "22000"
OUT_OF_RANGE = "22003"
INVALID_TIME = "22007"
INVALID_ARGUMENT = "22023"
INVALID_NUMBER = "22P02"
RESTRICT_VIOLATION = "23001"
NOT_NULL_VIOLATION = "23502"
FOREIGN_KEY_VIOLATION = "23503"
UNIQUE_VIOLATION = "23505"
CHECK_VIOLATION = "23514"
GENERATED_COLUMN = "428C9"
INSUFFICIENT_STOCK = "JD001"
NOT_ACTIVE = "JD002"
INVALID_TRANSITION = "JD003"
NOT_FOUND = "P0002"


class RequestRejectedError(Exception):
    """A single request was rejected. Bulk jobs report the same code and message as columns."""

    def __init__(self, sqlstate: str, message: str):
        super().__init__(f"{sqlstate}: {message}")
        self.sqlstate = sqlstate
        self.message = message
