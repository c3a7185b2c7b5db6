"""Natural key formats and strict integer parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation patterns for the store's natural keys and codes.
EMAIL_FORMAT = r"[^@\s]+@[^@\s]+\.[^@\s]+"
SKU_FORMAT = r"[A-Z0-9]++(?:-[A-Z0-9]++)*+"
WAREHOUSE_CODE_FORMAT = r"[A-Z0-9]{2,10}"
COUNTRY_CODE_FORMAT = r"[A-Z]{2}"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is empty or all spaces. Tabs and newlines are not blank."""
    return F.trim(text) == ""


def parse_integer(text: Column, integer_type: str = "long") -> Column:
    """Parse ASCII digits with an optional minus sign. Return null if invalid or out of range."""
    return F.when(matches(text, "-?[0-9]+"), text.try_cast(integer_type))


def parse_positive(text: Column, max_value: int) -> Column:
    """Parse ASCII digits as an integer from 1 to `max_value`. Return null for anything else."""
    number = text.try_cast("long")
    return F.when(matches(text, "[0-9]+") & number.between(1, max_value), number)
