"""Test that sequence packing preserves token IDs exactly and produces full sequences."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from canvass.llm.corpus import read_table
from canvass.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from canvass.llm.queries import packed_pieces
from canvass.llm.tokens import Encoder, extract_merge_ranks, read_vocabulary
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    canonicalize_rows,
    add_conflicting_columns,
)

TOKENIZER = Tokenizer.from_str(read_vocabulary())
RANKS = extract_merge_ranks(read_vocabulary())
ENCODER = Encoder(read_vocabulary(), RANKS)
FRAGMENTS = [
    *" \n\t'sa1.,\né  　\u0085\x1c😀<",
    " ",
    " ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    texts = [generate_text(rng, int(rng.lognormvariate(3.5, 1.3))) for _ in range(900)]
    return list(enumerate([*texts, *make_edge_case_texts(), " a" * 1023, " a" * 1024]))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_encoder_handles_custom_tokenizers_and_invalid_utf8():
    lowercase_tokenizer = Tokenizer.from_str(read_vocabulary())
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    assert RANKS and extract_merge_ranks(lowercase_tokenizer.to_str()) is None
    actual = Encoder(lowercase_tokenizer.to_str(), None).encode(
        pa.array(["İs It So", None])
    )
    assert actual.to_pylist() == [ids_of("İs It So", lowercase_tokenizer), []]
    invalid_utf8 = pa.array([b"cut \xc3 short"]).view(pa.string())
    assert ENCODER.encode(invalid_utf8).to_pylist() == [ids_of("cut � short")]


def test_long_windows_are_filled_from_shorter_tiers():
    windows = pack_tiers([12, 9, 7, 4, 6, 3, 3, 4], [4, 8, 16])
    lengths = {
        tier: [[piece.length for piece in w] for w in windows[tier]] for tier in windows
    }
    assert lengths == {16: [[12, 4], [9, 7]], 8: [[6, 2]], 4: [[4], [3, 1]]}


@given(st.lists(st.integers(1, 16), max_size=60))
def test_pack_tiers_matches_reference_packer(lengths):
    remaining, expected = sorted(lengths), {4: [], 8: [], 16: []}
    while remaining:
        tier, window = min(size for size in expected if size >= max(remaining)), []
        while remaining and (free_space := tier - sum(window)):
            remaining.remove(
                selected := max(
                    (size for size in remaining if size <= free_space),
                    default=min(remaining),
                )
            )
            window.append(min(selected, free_space))
            remaining += [selected - free_space] * (selected > free_space)
        expected[tier].append(window)
    for tier, windows in pack_tiers(lengths, list(expected)).items():
        assert [[piece.length for piece in window] for window in windows] == expected[
            tier
        ]


def test_steps_group_windows_of_similar_cost():
    windows = pack_tiers([16, 16, 9, 7, 9, 7], [16])[16]
    steps = balance_steps([windows[0], windows[2], windows[1], windows[3]], 2)
    assert [[len(window) for window in step] for step in steps] == [[1, 1], [2, 2]]


def test_every_token_is_packed_exactly_once_without_gaps(cluster, rows):
    docs = add_conflicting_columns(documents(cluster, rows), "ids", "pool", "start")
    pieces = pack_documents(docs, pool_bytes=300_000, step_tokens=4096).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.start, piece.length) == (len(ids_by_doc[piece.doc_id]), len(ids))
        ids_by_doc[piece.doc_id] += ids
    assert ids_by_doc == {doc_id: [*ids_of(text), 0] for doc_id, text in rows}
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id, piece.tier, piece.step_group]
        )
        sequence_lengths[
            piece.sequence_id, piece.tier, piece.step_group
        ] += piece.length
    pools = {sequence_id >> 32 for sequence_id, _, _ in sequence_lengths}
    assert (
        len(sequence_lengths) == len({piece.sequence_id for piece in pieces})
        and len(pools) > 3
    )
    assert all(length <= tier for (_, tier, _), length in sequence_lengths.items())
    assert sum(
        length < tier for (_, tier, _), length in sequence_lengths.items()
    ) <= len(pools)
    step_sizes = Counter((group, tier) for _, tier, group in sequence_lengths)
    assert {tier for _, tier in step_sizes} == {256, 512, 1024}
    assert len(step_sizes) == len(dict(step_sizes.keys()))
    assert all(count * tier <= 4096 for (_, tier), count in step_sizes.items())


def test_report_checksums_match_piece_token_ids(spark, request):
    data_dir = request.getfixturevalue("given")
    docs = read_table(spark, data_dir, "documents").collect()
    ids_by_doc = {row.doc_id: np.array([*ids_of(row.text), 0], "<u4") for row in docs}
    pieces = packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_packing_is_independent_of_row_order(spark, cluster, rows):
    expected = pack_documents(documents(spark, rows[:300]), pool_bytes=50_000).collect()
    actual = pack_documents(
        documents(cluster, rows[299::-1]), pool_bytes=50_000
    ).collect()
    assert canonicalize_rows(expected) == canonicalize_rows(actual)


def test_packs_null_and_duplicate_doc_ids_and_pads_sequences(spark):
    pieces = pack_documents(
        documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")]), tiers=[16]
    )
    (sequence,) = assemble_sequences(pieces, pad_id=7).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist() == [*ids_of("a b"), 0] * 3 + [7] * 7
    )
    assert sequence.piece_lengths == [3, 3, 3]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []
