"""Validation errors represented as column values.

Bulk jobs never raise on invalid data. A rule returns a `struct<sqlstate, message>` for rows that
violate it and null otherwise, so `coalesce` over the rules returns each row's first violation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright import errors

# Maps each SQLSTATE to the HTTP status and error code returned to clients.
HTTP_ERRORS = {
    errors.NOT_FOUND: (404, "NOT_FOUND"),
    errors.INVALID_ARGUMENT: (400, "INVALID_ARGUMENT"),
    errors.INVALID_NUMBER: (400, "INVALID_ARGUMENT"),
    errors.OUT_OF_RANGE: (400, "INVALID_ARGUMENT"),
    errors.INVALID_TIME: (400, "INVALID_ARGUMENT"),
    errors.INSUFFICIENT_STOCK: (409, "INSUFFICIENT_STOCK"),
    errors.NOT_ACTIVE: (409, "NOT_ACTIVE"),
    errors.INVALID_TRANSITION: (409, "INVALID_TRANSITION"),
}


def reject_when(
    condition: Column, sqlstate: str, message: str, *values: Column | str
) -> Column:
    """Return an error struct where `condition` is true. `values` fill the `%s` placeholders."""
    text = F.format_string(message, *values) if values else F.lit(message)
    return F.when(
        condition, F.struct(F.lit(sqlstate).alias("sqlstate"), text.alias("message"))
    )


def any_null(*columns: str) -> Column:
    has_null = F.lit(False)
    for column in columns:
        has_null |= F.col(column).isNull()
    return has_null


def web_error(
    status: Column | int,
    code: Column | str,
    message: Column,
    sqlstate: Column | None = None,
) -> Column:
    """Build an HTTP error as a `struct<http_status, error_code, message, sqlstate>`."""
    return F.struct(
        F.lit(status).alias("http_status"),
        F.lit(code).alias("error_code"),
        message.alias("message"),
        F.lit(sqlstate).cast("string").alias("sqlstate"),
    )


def as_web_error(sqlstate: Column, message: Column) -> Column:
    """Map a SQLSTATE to an HTTP error, or return null if there is no error.

    Unmapped codes become a generic 500 error so that no internal details leak.
    """
    known_sqlstates = F.lit(list(HTTP_ERRORS))
    status, code = (
        F.try_element_at(
            F.map_from_arrays(known_sqlstates, F.lit(list(values))), sqlstate
        )
        for values in zip(*HTTP_ERRORS.values())
    )
    internal_error = web_error(500, "INTERNAL_ERROR", F.lit("Internal server error"))
    mapped_error = web_error(status, code, message, sqlstate)
    return F.when(status.isNotNull(), mapped_error).when(
        sqlstate.isNotNull(), internal_error
    )
