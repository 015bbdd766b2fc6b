"""Column functions for whitespace normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    startswith,
    transform,
    trim,
    when,
    xxhash64,
)

# Unicode's White_Space plus U+001C to U+001F. Neither SQL's trim nor Java's \s covers them all.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches whitespace other than a plain space. The cheap "not printable ASCII" check runs first.
_SPECIAL_WHITE_SPACE_PATTERN = (
    "[^ -~](?<=["
    + "".join(rf"\x{{{ord(character):X}}}" for character in WHITE_SPACE)
    + "])"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends.

    Most texts contain only single spaces. Checking for that is several times cheaper than replacing unconditionally.
    """
    text = col(text) if isinstance(text, str) else text
    collapsed = regexp_replace(
        regexp_replace(text, _SPECIAL_WHITE_SPACE_PATTERN, " "), "  +", " "
    )
    return trim(
        when(
            text.contains("  ") | text.rlike(_SPECIAL_WHITE_SPACE_PATTERN), collapsed
        ).otherwise(text)
    )


def is_missing(text: Column | str) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not considered missing."""
    return coalesce(text, lit("")) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_entries(texts: Column | str) -> Column:
    """Strip each array element and drop null or blank ones, preserving order and duplicates."""
    return F.filter(transform(texts, strip), lambda entry: entry != "")


def plain_words(text: Column | str) -> Column:
    """Lowercase the text and extract the space-delimited tokens made up entirely of four or more letters a-z."""
    return regexp_extract_all(lower(text), lit("(?<![^ ])[a-z]{4,}+(?![^ ])"), 0)


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def hash_words(text: Column | str) -> Column:
    """Hash each token from ``words`` to a 64-bit integer, which is cheaper to shuffle and compare."""
    return transform(words(text), lambda word: xxhash64(word))


def to_absolute_url(href: Column | str, base_url: str) -> Column:
    """Prepend ``base_url`` to links that do not start with ``http``."""
    return concat(when(startswith(href, lit("http")), "").otherwise(base_url), href)
