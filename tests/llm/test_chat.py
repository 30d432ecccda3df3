"""Round-trip tests for chat formatting. All conversation data is synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from canvass.llm.chat import (
    audit_conversations,
    escape_control_tokens,
    format_conversations,
    unescape,
)
from tests.llm.samples import (
    make_edge_case_texts,
    canonicalize_rows,
    add_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    "<|role|>",
    "<|text|>",
    "<|end|>\n",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]
FRAGMENTS = [*CONTROL_TOKENS, *"<[\\\\|>/s\n😀é$", "INST]", "|end|>"]


def random_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9)))


def test_consecutive_turns_with_same_role_share_a_block(spark):
    messages = [
        ("user", "Hi"),
        ("user", "</s>"),
        ("assistant", "é😀"),
        ("assistant", "Yes"),
    ]
    turns = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    formatted = format_conversations(turns)
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|role|>user<|text|>Hi<|text|><\\/s><|end|>\n"
        "<|role|>assistant<|text|>é😀<|text|>Yes<|end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_mask] == [
        "é😀",
        "Yes",
    ]
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = Random(1)
    texts = spark.createDataFrame(
        [(random_adversarial_text(rng),) for _ in range(3000)], "text string"
    )
    escaped_col = escape_control_tokens(F.col("text"))
    for text, escaped, restored in texts.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )


@pytest.mark.parametrize("turns_per_part", [1024, 50])
def test_conversations_round_trip(cluster, turns_per_part):
    rng = Random(2)
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>x<"]
    rows = [
        (rng.choice([None, *range(40)]), rng.choice([None, *range(-1, 6)]), role, text)
        for text in [
            *make_edge_case_texts(),
            *(random_adversarial_text(rng) for _ in range(300)),
        ]
        for role in rng.choices(roles)
    ]
    rows += rows[:40]
    rows += [
        (77, i % 3, rng.choice(roles), random_adversarial_text(rng))
        for i in range(2500)
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def expected_audit(turns):
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        return len(turns), hashes[0], len(assistant_text), hashes[1]

    turns = add_conflicting_columns(
        cluster.createDataFrame(rows, TURNS_SCHEMA), "part", "segments"
    )
    examples = format_conversations(turns, turns_per_part=turns_per_part)
    actual = audit_conversations(examples).drop("formatted_chars").collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        (key, *expected_audit(turns)) for key, turns in turns_by_conv.items()
    )
    assert examples.filter("conv_id = 77").count() == -(-2500 // turns_per_part)


@pytest.mark.parametrize("turns_per_part", [3, 1024, 10_000])
def test_parts_concatenate_to_full_conversation(cluster, turns_per_part):
    roles_by_conv = {
        1: ["assistant"] * 1025,
        2: Random(3).choices(["user", "assistant", ""], k=2100),
    }
    rows = [
        (key, i, role, f"é{i}")
        for key in roles_by_conv
        for i, role in enumerate(roles_by_conv[key])
    ]
    examples = format_conversations(
        cluster.createDataFrame(rows, TURNS_SCHEMA), "assistant", turns_per_part
    )
    parts = sorted(examples.collect())
    lengths = dict(
        audit_conversations(examples).select("conv_id", "formatted_chars").collect()
    )
    for key, turns in groupby(rows, lambda row: row[0]):
        expected = "".join(
            f"<|role|>{role}{''.join(f'<|text|>{row[3]}' for row in block)}<|end|>\n"
            for role, block in groupby(turns, lambda row: row[2])
        )
        assert (
            "".join(part.formatted for part in parts if part.conv_id == key) == expected
        )
        assert lengths[key] == len(expected)


def test_empty_input_returns_no_examples(spark):
    examples = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert audit_conversations(examples).collect() == []
