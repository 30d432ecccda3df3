"""Synthetic corpora for the tests."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "version",
    "fields",
    "findings",
    "drops",
    "split",
    "repeats",
    "judged",
    "site",
    "row",
)

SYLLABLES = {
    "north": "ka lu mi ot ten sar vi uk".split(),
    "south": "ção de ra ño bel ez quí os".split(),
    "east": "по ни ска да ёт ве жи ла".split(),
}


def generate_text(rng: Random, n_words: int, language: str = "north") -> str:
    """Generate sentences of random synthetic words."""
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return "".join(
        "".join(word) + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words
    )


def make_edge_case_texts() -> list[str | None]:
    """Return texts that are null, blank, very short, very long or full of unusual characters."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "\n\n",
        "One",
        "12345 !?",
        "ÉCOLE École école İstanbul 😀😀 漢字 \x00 nul\x1fsep   end\u0085",
        "x" * 70_000,
        "la " * 3000,
        generate_text(Random(99), 90_000),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source); omitted values are null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows_with_length]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate ones, plus `extra_cols`."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def preserves_conflicting_columns(result: DataFrame) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` added by `add_conflicting_columns` are unchanged."""
    return {
        value for row in result.select(*CONFLICTING_COLUMNS).collect() for value in row
    } == {"extra"}


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return '' for null."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing A to Z."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def canonicalize_rows(rows) -> list[str]:
    """Return rows as sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def hamming_distance(a: int, b: int) -> int:
    """Return the Hamming distance between two signed or unsigned 64-bit integers."""
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints(rng: Random, count: int) -> list[int]:
    """Generate distinct signed fingerprints, most one to six bits away from an earlier one."""
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([*range(1, 7), 30]))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return [value - (value >> 63 << 64) for value in fingerprints]
