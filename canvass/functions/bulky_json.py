"""Fallback parser for the few payloads that Spark's JSON parser rejects or would reformat.

Most of these are malformed. However, Spark also rejects valid JSON with duplicate keys, very long
strings, keys or numbers, or deep nesting, and it rounds numbers. This parser has no such limits.
"""

import json
import re
from collections.abc import Callable
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Maximum nesting depth passed to a single `json.loads` call.
_MAX_PARSE_DEPTH = 200

_STRING_OR_BRACKET_RE = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


class RawNumber(NamedTuple):
    """A JSON number stored as its original text."""

    text: str

    def __bool__(self) -> bool:
        return bool(self.text.lower().partition("e")[0].strip("-0."))


class _RawNestedJson(NamedTuple):
    """An array or object nested beyond the depth limit, stored as compact JSON."""

    text: str


def _parse_with_placeholders(fragments: list[str | _RawNestedJson]) -> Any:
    """Parse JSON fragments, using NaN (not valid JSON) as the placeholder for each nested value."""
    nested_values = (
        fragment for fragment in fragments if isinstance(fragment, _RawNestedJson)
    )

    def resolve_placeholder(constant: str) -> _RawNestedJson:
        if nested := next(nested_values, None):
            return nested
        raise ValueError(f"{constant} is not JSON")

    text = "".join(
        " NaN " if isinstance(fragment, _RawNestedJson) else fragment
        for fragment in fragments
    )
    return json.loads(
        text,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=resolve_placeholder,
    )


def parse_json(text: str) -> Any:
    """Parse all of `text` as one JSON value or raise ValueError. The last duplicate key wins."""
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET_RE.finditer(text):
        first_char = text[token.start()]
        if first_char in "[{":
            if depth and depth % _MAX_PARSE_DEPTH == 0:
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
            depth += 1
        elif first_char in "]}" and depth:
            depth -= 1
            if depth and depth % _MAX_PARSE_DEPTH == 0:
                nested = _parse_with_placeholders(
                    [*stack.pop(), text[offset : token.end()]]
                )
                stack[-1].append(_RawNestedJson(_to_compact_json(nested)))
                offset = token.end()
    if depth:
        raise ValueError("a bracket is never closed")
    return _parse_with_placeholders([*stack[0], text[offset:]])


def _to_compact_json(value: Any) -> str:
    if isinstance(value, RawNumber | _RawNestedJson):
        return value.text
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        fields = (
            f"{_to_compact_json(name)}:{_to_compact_json(field)}"
            for name, field in value.items()
        )
        return f"{{{','.join(fields)}}}"
    return json.dumps(value, ensure_ascii=False)


def to_text(value: Any) -> str | None:
    """Return strings and None as is, other values as compact JSON. Lone surrogates become '?'."""
    if value is None:
        return None
    return (
        (value if isinstance(value, str) else _to_compact_json(value))
        .encode(errors="replace")
        .decode()
    )


def apply_fallback_parser(
    text: Column, parser: Callable[[str], Any], result_type: pa.DataType
) -> Column:
    """Apply `parser` to non-null values of `text`. Pass null for rows that need no fallback."""

    def parse_batch(batch: pa.Array) -> pa.Array:
        raw_values = batch.cast(pa.large_binary()).to_pylist()
        parsed_values = [
            None if raw is None else parser(raw.decode(errors="replace"))
            for raw in raw_values
        ]
        return pa.array(parsed_values, result_type)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for every filter on its result.
    return F.arrow_udf(parse_batch, from_arrow_type(result_type)).asNondeterministic()(
        text
    )
