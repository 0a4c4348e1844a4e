"""Helpers for the numbers, flags and statuses used by the service and landed files. Invalid input parses to null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trim, when

TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit decimal integer, allowing an optional sign and surrounding spaces."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds from a string containing only digits."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def is_one_of(text: Column, words: tuple[str, ...]) -> Column:
    """Check whether ``text`` matches one of the given ASCII words, ignoring case."""
    return text.rlike(rf"(?i)\A({'|'.join(words)})\z")


def parse_flag(text: Column) -> Column:
    """Parse a boolean from its common spellings, ignoring case and surrounding spaces."""
    text = trim(text)
    return when(is_one_of(text, TRUE_WORDS), True).when(
        is_one_of(text, FALSE_WORDS), False
    )


def flag_text(flag: Column) -> Column:
    """Format a boolean as the string used in snapshots: True or False."""
    return when(flag, "True").when(~flag, "False")


def is_signed() -> Column:
    """Check whether ``status`` is exactly ``signed``. Case and trailing whitespace are significant."""
    return col("status") == "signed"


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    condition = lit(True)
    for name in column_names:
        condition &= col(name).isNotNull()
    return condition
