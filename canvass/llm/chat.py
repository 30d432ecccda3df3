r"""Chat template formatting for training data, using only native Spark expressions.

The template starts a new block when the role changes. Consecutive turns of a role share a block:

    <|role|>user<|text|>Hello<|text|>Anyone there?<|end|>
    <|role|>assistant<|text|>Yes.<|end|>

Within roles and texts, anything resembling a control token (`<|`, `<s>`, `</s>`, `[INST]`,
`[/INST]`) is escaped with a backslash after its first character. Already escaped tokens get another
backslash, which makes escaping reversible: `</s>` becomes `<\/s>`, and that becomes `<\\/s>`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.corpus import extract_byte_ranges
from canvass.operators.ordered import add_running_aggregates
from canvass.sources.files import materialize

ROLE = "<|role|>"
TEXT = "<|text|>"
END = "<|end|>\n"

_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"


def escape_control_tokens(text: Column) -> Column:
    """Escape every control token in the text."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with a `role` and its consecutive `texts`."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        merged_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        updated_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), merged_block
        )
        same_role = last_block["role"] == turn["role"]
        return F.when(same_role, updated_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, append_turn)


def _build_segments(
    blocks: Column, previous_role: Column, is_last_part: Column, trained_role: str
) -> Column:
    """Build the segments of the formatted text, each with a `trained` flag for the loss mask.

    A block of `previous_role` is still open at the start. The final block is closed only if
    `is_last_part` is true.
    """

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(
            F.coalesce(text, F.lit("")).alias("text"), F.lit(trained).alias("trained")
        )

    def render_block(block: Column, index: Column) -> Column:
        trained = block["role"] == trained_role
        text_segments = F.transform(
            block["texts"],
            lambda text: F.array(
                make_segment(F.lit(TEXT)), make_segment(text, trained)
            ),
        )
        prefix = F.when((index > 0) | previous_role.isNotNull(), END + ROLE).otherwise(
            ROLE
        )
        is_new_block = (index > 0) | ~block["role"].eqNullSafe(previous_role)
        header = make_segment(F.when(is_new_block, F.concat(prefix, block["role"])))
        return F.array_prepend(F.flatten(text_segments), header)

    return F.array_append(
        F.flatten(F.transform(blocks, render_block)),
        make_segment(F.when(is_last_part, END)),
    )


def _build_loss_mask(segments: Column) -> Column:
    def add_segment(state: Column, segment: Column) -> Column:
        last_span, spans = state["last"], state["spans"]
        span = F.struct(
            last_span["end"].alias("start"),
            (last_span["end"] + F.length(segment["text"])).alias("end"),
            last_span["end_byte"].alias("start_byte"),
            (last_span["end_byte"] + F.octet_length(segment["text"])).alias("end_byte"),
        )
        spans = F.when(segment["trained"], F.array_append(spans, span)).otherwise(spans)
        return F.struct(span.alias("last"), spans.alias("spans"))

    span_type = "struct<start: int, end: int, start_byte: int, end_byte: int>"
    initial_state = F.expr("((0, 0, 0, 0), array())").cast(
        f"struct<last: {span_type}, spans: array<{span_type}>>"
    )
    return F.aggregate(
        segments, initial_state, add_segment, lambda state: state["spans"]
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part`, `n_parts` and each part's `role_before`. Only long conversations need ranking."""
    part_counts = turns.groupBy("conv_id").agg(F.ceil(F.count("*") / turns_per_part))
    long_convs = materialize(
        part_counts.toDF("long_id", "n_parts").filter("n_parts > 1")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ranked = add_running_aggregates(
        turns.join(long_convs, join_condition),
        ["conv_id"],
        ["turn"],
        {"place": "1"},
        {"before": "turn.role"},
    )
    split_turns = ranked.selectExpr(
        *turns.columns,
        f"place DIV {turns_per_part:d} AS part",
        "n_parts",
        f"IF(place % {turns_per_part:d} = 0, before, NULL) AS role_before",
    )
    return split_turns.union(
        turns.join(long_convs, join_condition, "left_anti").selectExpr(
            "*", "0L", "1L", "NULL"
        )
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training examples.

    Returns `conv_id`, `part`, `n_parts`, the `formatted` text and its `loss_mask`: the zero-based
    start and end offsets of each `trained_role` text, in both code points and bytes.

    A conversation has a single part, numbered 0, unless it exceeds `turns_per_part` rows. It is then
    split into parts of that size, so that very long conversations are distributed across tasks. The
    concatenated parts form the same text regardless of the split. Offsets are relative to each part.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation.
    Rows with a null `turn` sort last. Ties on `turn` are broken by role and text, and duplicate rows
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    keys = ["conv_id", "part", "n_parts"]
    parts = _split_into_parts(
        turns.select("conv_id", turn.alias("turn")), turns_per_part
    ).groupBy(*keys)
    escaped = F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda turn: F.struct(
            *(
                escape_control_tokens(turn[name]).alias(name)
                for name in ("role", "text")
            )
        ),
    )
    is_last_part = F.expr("part + 1 = n_parts")
    segments = _build_segments(
        _merge_adjacent_turns(escaped), F.max("role_before"), is_last_part, trained_role
    )
    return parts.agg(segments.alias("segments")).select(
        *keys,
        F.array_join("segments.text", "").alias("formatted"),
        _build_loss_mask(F.col("segments")).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text back into the original `role` and `text` of each turn."""

    def parse_block(block: Column) -> Column:
        return F.transform(
            F.slice(block, 2, F.size(block)),
            lambda text: F.struct(
                unescape(block[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(
        F.split(formatted, f"{re.escape(ROLE)}|{re.escape(END)}"), ""
    )
    fields = F.transform(blocks, lambda block: F.split(block, re.escape(TEXT)))
    return F.flatten(F.transform(fields, parse_block))


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape the spans selected by the loss mask and concatenate them in order."""
    masked = extract_byte_ranges(
        formatted, loss_mask["start_byte"], loss_mask["end_byte"]
    )
    return F.array_join(F.transform(masked, unescape), "")


def audit_conversations(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums from formatted examples, for reconciliation with their source.

    Returns per conversation: `n_turns`, `turns_sha256` (of role, newline, text, newline for each
    turn), `loss_chars` and `loss_sha256` (of `extract_trained_text`), and `formatted_chars`. SHA-256
    digests of parts cannot be merged, so this check reassembles multi-part conversations.
    """
    turns = F.transform(
        parse_turns(F.col("formatted")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = examples.withColumn(
        "trained", extract_trained_text(F.col("formatted"), F.col("loss_mask"))
    )
    sorted_parts = F.expr("sort_array(collect_list(struct(part, formatted, trained)))")
    reassembled = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            *(
                F.array_join(sorted_parts[name], "").alias(name)
                for name in ("formatted", "trained")
            )
        )
    )
    conversations = reassembled.union(
        parts.filter("n_parts = 1").select(*reassembled.columns)
    )
    return conversations.withColumn("turns", turns).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
