"""Parse null markers and numbers from string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif, rlike, substring_index, when

# Sentinel that the warehouse writes in place of null.
NULL_MARKER = "<nil>"

# Eighteen digits always fit a 64-bit integer.
_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}(\.0+)?\z"


def restore_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace exact matches of the null marker with null; substring matches are left unchanged."""
    return df.replace(NULL_MARKER, None, columns) if columns else df


def null_if_empty(column: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(column, lit(""))


def parse_truncated_integer(column: Column | str) -> Column:
    """Parse a number and truncate it to an integer; return null if it is not numeric."""
    return _extract_integer_part(column, _NUMBER_PATTERN)


def parse_integer(column: Column | str) -> Column:
    """Parse an integer written as 3 or 3.0; return null for anything else."""
    return _extract_integer_part(column, _INTEGER_PATTERN)


def _extract_integer_part(column: Column | str, pattern: str) -> Column:
    digits = substring_index(column, ".", 1)
    return when(rlike(column, lit(pattern)), digits.try_cast("bigint"))
