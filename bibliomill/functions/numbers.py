"""Strict numeric parsing and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, md5, regexp_substr, substring, when

from bibliomill.functions.text import strip

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_integer(text: Column | str) -> Column:
    """Check for an optionally signed ASCII integer of any length, ignoring surrounding whitespace."""
    return strip(text).rlike(INTEGER_PATTERN)


def to_int(text: Column | str) -> Column:
    """Parse a string as a 32-bit integer. Return null for invalid input such as '2020.7' or '1e3'."""
    return regexp_substr(strip(text), lit(INTEGER_PATTERN)).try_cast("int")


def to_double(text: Column | str) -> Column:
    """Parse a string as a finite double. Return null for invalid input such as '48,85', 'NaN' or '1e999'."""
    number = regexp_substr(strip(text), lit(DECIMAL_PATTERN)).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def deterministic_uniform(salt: str, key: Column | str) -> Column:
    """Hash the salt and key to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning. Use different salts for independent
    draws with the same key.
    """
    digest = md5(concat(lit(f"{salt}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
