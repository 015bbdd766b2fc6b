"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into a block, delimited by ``<also>``:

    <turn>user
    First message<also>Second message</turn>
    <turn>assistant
    Answer</turn>

Every marker starts with ``<``, which never appears in an escaped role or text. Message content therefore cannot inject
a turn, and the input rows round-trip exactly through ``parse_turns``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    instr,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import skew_join
from bibliomill.sources.scratch import stage

OPEN = "<turn>"
ALSO = "<also>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"

# Maximum number of turns collected into a single row.
MAX_TURNS = 1_000

# Escape sequences, applied in order. A newline terminates the role, so roles must also escape newlines.
_TEXT_ESCAPES = [("&", "&amp;"), ("<", "&lt;")]
_ROLE_ESCAPES = [*_TEXT_ESCAPES, ("\n", "&#10;")]


def _escape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), escapes, text
    )


def unescape(text: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    return _escape(text, [(escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES)])


def _merge_turn(blocks: Column, turn: Column) -> Column:
    role = _escape(turn.role, _ROLE_ESCAPES)
    text = array(_escape(turn.text, _TEXT_ESCAPES))
    last = try_element_at(blocks, lit(-1))
    merged = last.withField("texts", concat(last.texts, text))
    return when(
        last.role == role, concat(F.slice(blocks, 1, size(blocks) - 1), array(merged))
    ).otherwise(concat(blocks, array(struct(role.alias("role"), text.alias("texts")))))


def _build_segments(block: Column) -> Column:
    """Build one struct per turn with its ``text``, the markup ``before`` and ``after`` it, and a ``trained`` flag."""
    return transform(
        block.texts,
        lambda text, index: struct(
            when(index == 0, concat(lit(OPEN), block.role, lit("\n")))
            .otherwise(ALSO)
            .alias("before"),
            text.alias("text"),
            when(index == size(block.texts) - 1, CLOSE).otherwise("").alias("after"),
            (block.role == TRAINED_ROLE).alias("trained"),
        ),
    )


def _extend_loss_mask(mask: Column, segment: Column) -> Column:
    start = mask.end + F.length(segment.before)
    length = F.length(segment.text)
    span = array(struct(start.alias("start"), length.alias("length")))
    spans = when(segment.trained, concat(mask.spans, span)).otherwise(mask.spans)
    return struct(
        (start + length + F.length(segment.after)).alias("end"), spans.alias("spans")
    )


def _with_part_numbers(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` number to each turn. Conversations longer than ``max_turns`` are split with a distributed sort."""
    oversized = stage(
        turns.groupBy("conv_id").count().filter(col("count") > max_turns),
        "long-conversations",
    )
    if not oversized.rows:
        return turns.withColumn("part", lit(0))
    with_counts = skew_join(turns, oversized.df, ["conv_id"], nulls_match=True)
    numbered = add_row_numbers(
        with_counts.filter("count IS NOT NULL"), turns.columns, "number"
    )
    first_row_numbers = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    parts = skew_join(
        numbered, first_row_numbers, ["conv_id"], nulls_match=True
    ).select(*turns.columns, expr(f"int((number - first) div {max_turns:d}) AS part"))
    return parts.unionByName(
        with_counts.filter("count IS NULL").select(*turns.columns, lit(0).alias("part"))
    )


def format_conversations(
    conversations: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted ``text`` with ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length`` in code points, and covers assistant text without markup.
    A conversation becomes one row with ``part`` 0, or is split into self-contained parts of up to ``max_turns`` turns.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation, and a null ``turn``
    sorts first. Rows with the same ``turn``, including duplicates, are all kept and ordered by role and text. Other
    columns are ignored.
    """
    non_null_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turns = _with_part_numbers(
        conversations.select("conv_id", "turn", *non_null_cols), max_turns
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    blocks = aggregate(
        sorted_turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        _merge_turn,
    )
    grouped = turns.groupBy("conv_id", "part").agg(
        flatten(transform(blocks, _build_segments)).alias("segments")
    )
    text = array_join(
        transform("segments", lambda s: concat(s.before, s.text, s.after)), ""
    )
    empty_mask = expr(
        "CAST((0, array()) AS struct<end: int, spans: array<struct<start: int, length: int>>>)"
    )
    spans = aggregate(
        "segments", empty_mask, _extend_loss_mask, lambda mask: mask.spans
    )
    return grouped.select(
        "conv_id", "part", text.alias("text"), spans.alias("loss_spans")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of structs with the ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        role = unescape(substr(header, lit(len(OPEN) + 1)))
        texts = split(substr(block, F.length(header) + 2), ALSO)
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    return flatten(transform(array_remove(split(formatted, CLOSE), ""), parse_block))


def count_redundant_markup_chars(formatted: Column) -> Column:
    """Count the markup characters saved by merging a part into a preceding part that ends with its first role."""
    return len(CLOSE) + instr(formatted, "\n") - len(ALSO)


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.length)),
    )
    return array_join(texts, "")
