"""Small test corpora and helpers. All words, insults and conversations are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "score row key text_key fingerprint group starts kept shard slot salt leaks token_ids rank _hash".split()


def random_words(rng, count, vocab_size=5_000):
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(count)]


def random_text(rng, count, vocab_size=5_000):
    return " ".join(random_words(rng, count, vocab_size))


def edge_case_rows():
    """Return (id, text) pairs covering nulls, blanks, duplicates, ties, Unicode and one multi-megabyte text."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "  Two\twords\n"),
        (6, "12 34 !? 56"),
        (
            7,
            "Ünïcode and wide 　 spaces 😀 漢字 İß \x00 <|endoftext|>  <|endoftext|>\n\n it's  end ",
        ),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, random_text(rng, 70)),
        (9, random_text(rng, 70)),
        (None, duplicate_text),
        (None, random_text(rng, 60)),
        (None, None),
        (-(2**63), random_text(rng, 55)),
        (2**63 - 1, duplicate_text),
        (10, random_text(rng, 450_000)),
    ]


def create_documents_df(spark, rows, clashing=False):
    """Create a documents DataFrame with three partitions. ``clashing`` adds columns to test for name collisions."""
    table = pa.table(
        list(zip(*rows)) or [[], []],
        schema=pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    for name in COLLIDING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def collect_tuples(df, *columns):
    table = df.select(*columns or df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def has_same_rows(actual, expected):
    """Compare rows, ignoring order but counting duplicates. Unlike ==, a failed assertion does not print megabytes."""
    return sorted(map(repr, actual)) == sorted(map(repr, expected))


def read_pairs(folder, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        Path(folder, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
