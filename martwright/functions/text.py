"""String expressions that follow warehouse rules for column widths, names and numeric strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def truncate_to_width(text: Column | str, width: int) -> Column:
    """Truncate text to a published column's ``width`` in code points, as Spark's cast does not."""
    return F.substring(text, 1, width)


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def full_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces. A missing middle part leaves two spaces."""
    return F.concat_ws(" ", *map(or_empty, parts))


def decode(code: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``code`` in ``mapping`` by exact match, returning null for unmapped codes."""
    return F.coalesce(*(F.when(code == key, value) for key, value in mapping.items()))


def integer_or_null(text: Column | str) -> Column:
    """Parse trimmed text as a 32-bit integer, returning null if it is invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("int"))


def integer_parse_error(text: Column | str) -> Column:
    """Return the reason ``integer_or_null`` rejects the text, or null for valid or null text."""
    trimmed = F.trim(text)
    return (
        F.when(trimmed == "", "empty")
        .when(~trimmed.rlike(_SIGNED_DIGITS), "not_integer")
        .when(trimmed.isNotNull() & trimmed.try_cast("int").isNull(), "out_of_range")
    )


def format_as_integer(number: Column) -> Column:
    """Format as an integer string, rounding half away from zero: 10022.5 becomes '10023'."""
    return number.try_cast("decimal(38,0)").cast("string")
