"""Strict validation and parsing of payment fields, with no trimming, repair or inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_ACCOUNT_PATTERN = "[0-9A-Fa-f]{1,16}"
UNSIGNED_INT_PATTERN = "[0-9]{1,9}"
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = "-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
DECIMAL_AMOUNT_PATTERN = "-?[0-9]{1,16}(?:[.][0-9]{1,2})?"
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]"


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike `$`, the anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def decode_account(account: Column) -> Column:
    """Convert an account of 1-16 ASCII hex digits to an unsigned decimal string, or null if invalid.

    Validation is required because `conv` parses "12G4" as 18 and fails on values over 64 bits.
    """
    return F.when(matches(account, HEX_ACCOUNT_PATTERN), F.conv(account, 16, 10))


def parse_minute(text: Column) -> Column:
    """Parse a strict yyyy/MM/dd HH:mm string as `timestamp_ntz`, or return null if invalid."""
    iso_text = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(matches(text, TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to the given numeric type if it fully matches `pattern`, else return null."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def is_binary(col_name: str) -> Column:
    """Return true if the column is 0 or 1. Any other label or prediction is treated as unknown."""
    return F.col(col_name).isin(0, 1)


def is_finite(col_name: str) -> Column:
    """Return true if the column is not NaN or infinite. Uses a range check for predicate pushdown."""
    return (F.col(col_name) > float("-inf")) & (F.col(col_name) < float("inf"))


def all_not_null(col_names: tuple[str, ...]) -> Column:
    """Return true if all the columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
