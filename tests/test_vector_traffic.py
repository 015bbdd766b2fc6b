"""Tests that text vectors are shuffled in a compact, lossless encoding."""

import random
import re

import numpy as np

from bibliomill.analytics import related
from bibliomill.tasks import vectors
from tests.tables import create_df, publication


def test_varint_encoding_round_trips():
    values = [0, 127, 128, 2**14 - 1, 2**14, 2**35, 2**63 - 1]
    offsets = [0, 0, 2, 2, 7, 7]
    encoded = vectors.encode_varints(np.array(values), np.array(offsets))
    assert [len(row) for row in encoded.to_pylist()] == [0, 2, 0, 22, 0]
    assert [array.tolist() for array in vectors.decode_varints(encoded)] == [
        values,
        offsets,
    ]


def test_multi_block_runs_avoid_shuffling_weights_and_match_single_block_runs(
    spark, monkeypatch, capsys
):
    rng = random.Random(2)
    titles = (
        " ".join(f"w{rng.randrange(150)}" for _ in range(rng.randrange(9)))
        for _ in range(200)
    )
    df = create_df(
        spark,
        "publications",
        [publication(n, title=title) for n, title in enumerate(titles)],
    )
    related_df = related.related_publications(df, block_rows=8, overlap=3)
    related_df.explain()
    assert not re.search("weights#|words#", capsys.readouterr().out)
    monkeypatch.setattr(related, "_BLOCKS_PER_RUN", 1)
    expected = related.related_publications(df, block_rows=8, overlap=3).collect()
    assert len(expected) > 500 and sorted(related_df.collect()) == sorted(expected)
