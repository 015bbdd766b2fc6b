"""Fuzz the text expressions against Python on thousands of random strings. The malformed inputs are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnotnull

from bibliomill.functions.json_values import parse_json_string_array, parse_json_strict
from bibliomill.functions.numbers import to_double, to_int
from bibliomill.functions.text import WHITE_SPACE, plain_words, squeeze, strip, words
from tests import plain

INVISIBLE_CHARS = [chr(code) for code in (0, 0x1B, 0x180E, 0x200B, 0xFEFF)]
TEXT_FRAGMENTS = [
    *WHITE_SPACE,
    *INVISIBLE_CHARS,
    *" " * 12,
    "Word",
    "data",
    "a",
    "à",
    "…",
    "İ",
    chr(0x212A),
    "𝛽",
    "ß",
    "²",
    "_",
    "7",
]
NUMBER_FRAGMENTS = [*"0019+-.eE, \n", "2147483647", "٣", chr(0xA0)]
JSON_FRAGMENTS = [*'[]{},:" \\\n', "null", "1", "tru", '"a"', r"é", "'"]


def random_texts(fragments, max_fragments):
    rng = random.Random(8)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(4000)
    ]


def mutate_text(text):
    """Return variants of the text with a fragment inserted, or a character replaced or deleted, at each position."""
    splits = (
        (text[:pos], text[pos + skip :])
        for pos in range(len(text) + 1)
        for skip in (0, 1)
    )
    return [
        prefix + fragment + suffix
        for prefix, suffix in splits
        for fragment in ["", *JSON_FRAGMENTS]
    ]


def string_list(text):
    value = plain.parse_json(text)
    return (
        value
        if isinstance(value, list)
        and all(isinstance(entry, str | None) for entry in value)
        else None
    )


def assert_matches_reference(spark, texts, expression, reference_fn):
    df = spark.createDataFrame(pa.table({"text": texts}))
    mismatches = [
        (text, actual)
        for text, actual in df.select("text", expression).collect()
        if actual != reference_fn(text)
    ]
    assert not mismatches[:5]


def test_whitespace_has_29_chars_and_excludes_invisible_chars():
    assert len(WHITE_SPACE) == 29 and not set(WHITE_SPACE) & set(INVISIBLE_CHARS)


@pytest.mark.parametrize(
    ("expression", "function"),
    [
        (strip, str.strip),
        (squeeze, plain.squeeze),
        (words, plain.words),
        (
            plain_words,
            lambda text: [
                w
                for w in text.lower().split(" ")
                if len(w) > 3 and w.isascii() and w.isalpha()
            ],
        ),
    ],
)
def test_text_expressions_match_reference(spark, expression, function):
    assert_matches_reference(
        spark, random_texts(TEXT_FRAGMENTS, 12), expression("text"), function
    )


def test_numeric_parsing_matches_reference(spark):
    texts = random_texts(NUMBER_FRAGMENTS, 5)
    assert_matches_reference(
        spark,
        texts,
        to_int("text"),
        lambda text: plain.int32_or_none(plain.parse_int(text.strip())),
    )
    assert_matches_reference(spark, texts, to_double("text"), plain.decimal)


def test_malformed_json_arrays(spark):
    assert_matches_reference(
        spark,
        mutate_text(json.dumps(["Zoë", None, 'a"b'])),
        parse_json_string_array("text"),
        string_list,
    )


def test_malformed_json_objects(spark):
    texts = mutate_text(json.dumps({"known": [1, "x"], "other": {"b": None}}))
    is_valid_object = isnotnull(parse_json_strict("text", "struct<known: variant>"))
    assert_matches_reference(
        spark,
        texts,
        is_valid_object,
        lambda text: isinstance(plain.parse_json(text), dict),
    )
