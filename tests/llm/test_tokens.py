"""Test tokenization and token files against the tokenizer library's output for unsplit texts."""

import os
import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bibliomill.llm import queries
from bibliomill.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_index,
    write_token_files,
)
from bibliomill.llm.tokenization import token_ids
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    read_pairs,
    has_same_rows,
    collect_tuples,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0     　​",
    *"aZ9é߀😀.,'<|",
    "  ",
    "\n\n",
    "'s",
    "'ll",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, file):
    rng, file = random.Random(6), os.path.join(os.environ["TOKENIZER_DIR"], file)
    fragments = [*TEXT_FRAGMENTS, "the", " word", "<|endoftext|>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(20_000)
    ]
    tokens_df = create_documents_df(spark, rows).select(
        "doc_id", token_ids(spark, "text", file)
    )
    assert has_same_rows(
        collect_tuples(tokens_df.toDF("doc_id", "ids")),
        [(i, plain.token_ids(text, file)) for i, text in rows],
    )


def test_sample_corpus_round_trip(spark, sample_folder, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokens_by_doc = {
        doc_id: plain.token_ids(text)
        for doc_id, text in sorted(read_pairs(sample_folder))
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens), plain.crc32(tokens))
        for (doc_id, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert (
        sorted(collect_tuples(queries.document_tokens(spark, sample_folder)))
        == expected
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = edge_case_rows()
    output_path = str(tmp_path / "tokens")
    write_token_files(create_documents_df(spark, rows, clashing=True), output_path)
    stored_rows = [
        row
        for file in sorted(Path(output_path).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["doc_id"] for row in stored_rows] == [None] * 3 + sorted(
        i for i, _ in rows if i is not None
    )
    assert has_same_rows(
        [(row["doc_id"], row["token_ids"]) for row in stored_rows],
        [(i, plain.token_ids(t)) for i, t in rows],
    )
    offsets = accumulate((row["n_tokens"] for row in stored_rows), initial=0)
    expected = [
        (row["doc_id"], offset, row["n_tokens"])
        for row, offset in zip(stored_rows, offsets)
    ]
    assert has_same_rows(collect_tuples(read_token_index(spark, output_path)), expected)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoding, stored_as
):
    rng = random.Random(7)
    output_path = str(tmp_path / "tokens")
    rows = [(doc_id, random_text(rng, 100)) for doc_id in range(1_000)]
    write_token_files(
        create_documents_df(spark, rows),
        output_path,
        layout=TokenFileLayout(encoding, 2**16, 2**12, page_rows=8),
    )
    footer = pq.read_metadata(min(Path(output_path).glob("*.parquet")))
    id_column, _, token_column = map(footer.row_group(0).column, range(3))
    assert (
        footer.num_row_groups > 1
        and stored_as in token_column.encodings
        and "DELTA_BINARY_PACKED" in id_column.encodings
    )
    assert id_column.has_column_index and token_column.has_offset_index

    filtered_df = read_token_files(spark, output_path).filter("doc_id = 123")
    assert filtered_df.first().token_ids == plain.token_ids(rows[123][1])
    filtered_df.explain("formatted")
    assert "EqualTo(doc_id,123)" in capsys.readouterr().out
    read_token_index(spark, output_path).explain("formatted")
    assert "token_ids" not in capsys.readouterr().out
