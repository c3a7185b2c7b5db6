"""Strict JSON parsing for requests, and JSON serialization for responses and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_OUTPUT_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with Spark's extensions disabled. Scalars read as strings keep their raw text."""
    return F.from_json(text, schema, _STRICT_PARSE_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. Wrapping the text in an
    array, followed by a sentinel it cannot contain, shows whether the parser consumed all of it.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.coalesce(
        F.get(parse_json(wrapped, "array<string>"), 1) == sentinel, F.lit(False)
    )


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check for a JSON array (`[`) or object (`{`), which `from_json` accepts interchangeably."""
    return text.rlike(rf"\A[ \t\r\n]*\{bracket}")


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def document(*columns: str, **computed: Column) -> Column:
    """Build a struct with camelCase keys from the named columns, followed by the computed ones."""
    fields = {name: F.col(name) for name in columns} | computed
    return F.struct(*(value.alias(camel_case(name)) for name, value in fields.items()))


def to_json_string(value: Column, keep_nulls: bool = True) -> Column:
    """Serialize to compact JSON, with UTC timestamps truncated to milliseconds."""
    return F.to_json(
        value, _OUTPUT_OPTIONS | {"ignoreNullFields": str(not keep_nulls).lower()}
    )
