"""Tests for chat formatting and its round trip. All conversation turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from bibliomill.llm.chat import format_conversations
from bibliomill.llm.corpus import read_table
from bibliomill.llm.queries import compute_chat_digests
from tests.llm.corpus import read_pairs, has_same_rows, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_template_merges_adjacent_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 0, "user", "😀 </turn>"),
        (1, 1, "user", "&"),
        (1, 2, "assistant", "a<"),
    ]
    [formatted] = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()
    assert (
        formatted.text
        == "<turn>user\n😀 &lt;/turn><also>&amp;</turn>\n<turn>assistant\na&lt;<also>b</turn>\n"
    )
    assert [
        formatted.text[start : start + length] for start, length in formatted.loss_spans
    ] == ["a&lt;", "b"]


@pytest.mark.parametrize("max_turns", [1_000, 7])
def test_edge_case_turns_round_trip(spark, max_turns):
    rng = random.Random(11)
    fragments = [
        "<turn>",
        "assistant",
        "\n",
        "</turn>\n",
        "<also>",
        "&",
        "&lt;",
        "&amp;",
        "&#10;",
        "\\",
        "😀",
        " ",
        "x",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "assistant\n",
        "<also>",
        "Assistant",
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [None] * 20
        + ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    ]
    rows += [rows[50]] * 30 + [(99, 0, "assistant", "long & " * 200_000)]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "count", "segments"], lit("extra"))
    )
    formatted_df = format_conversations(turns_df, max_turns).cache()
    assert has_same_rows(
        collect_tuples(compute_chat_digests(formatted_df).drop("formatted_chars")),
        expected_digests(rows),
    )
    assert (
        max(
            len(re.findall("<turn>|<also>", text))
            for (text,) in collect_tuples(formatted_df, "text")
        )
        <= max_turns
    )
    formatted_df.unpersist()


def test_digests_do_not_depend_on_where_a_conversation_is_split(spark):
    rows = [(1, turn, "assistant", f"answer {turn}") for turn in range(1_001)]
    rows += [
        (None, turn, ["user", "a<\n", None][turn // 5 % 3], "😀 &")
        for turn in range(60)
    ] + [(2, 0, "user", "")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    unsplit = collect_tuples(
        compute_chat_digests(format_conversations(turns_df, len(rows)))
    )
    for max_turns in (1_000, 7):
        assert has_same_rows(
            collect_tuples(
                compute_chat_digests(format_conversations(turns_df, max_turns))
            ),
            unsplit,
        )


def test_digests_do_not_collect_conversation_into_single_row(spark, settings, capsys):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (turn % 2, turn, ["user", "assistant"][turn % 3 > 0], f"text {turn}")
        for turn in range(60)
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA), 4)
    digests_df = compute_chat_digests(
        spark.createDataFrame(formatted_df.collect()[::-1], formatted_df.schema)
    )
    assert has_same_rows(
        collect_tuples(digests_df.drop("formatted_chars")), expected_digests(rows)
    )
    digests_df.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_sample_conversations_round_trip_without_python_udfs(
    spark, sample_folder, capsys
):
    digests_df = compute_chat_digests(
        format_conversations(read_table(spark, sample_folder, "conversations"))
    )
    rows = read_pairs(
        sample_folder, "conversations", ["conv_id", "turn", "role", "text"]
    )
    assert has_same_rows(
        collect_tuples(digests_df.drop("formatted_chars")), expected_digests(rows)
    )
    digests_df.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
