"""Tests for tokenization, planning and sequence packing, using round trips and a best-fit baseline."""

import os
import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_contiguous_packing,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, read_raw_rows, collect_tuples
from voltlake.llm import queries, recipe, tokenizing
from voltlake.llm.packing import assemble_sequences, pack_pieces
from voltlake.llm.packing_plan import plan_sequences

FRAGMENTS = [
    *"aZÉßÿİΣς.,!'\"-<|>19 \t\n\x0b\x1c\x85\xa0̸́ 😀中",
    *["'s", "'LL", "word", "<|endoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


def tokenizer_path(name: str = recipe.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    rows, max_length: int, tokenizer_file: str = recipe.TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), max_length):
            piece_ids = token_ids[start : start + max_length]
            token_bytes = struct.pack(f"<{len(piece_ids)}I", *piece_ids)
            pieces.append(
                (doc_id, start // max_length, start, len(piece_ids), token_bytes)
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_planned_sequences(lengths: list[int], capacity: int) -> int:
    return sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), capacity)
    )


@pytest.fixture(scope="module")
def word_encoder():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    assert tokenizing._supports_word_caching(tokenizer_json)
    return tokenizing._CachedWordEncoder(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_cached_word_encoder_matches_tokenizer(word_encoder, input_texts):
    tokenizer = word_encoder.tokenizer
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in input_texts
    ]
    assert word_encoder.encode(pa.array(input_texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.just(10**12)))
def test_plan_assigns_every_piece_exactly_once(length_counts):
    assigned_counts = Counter()
    for free_space, pieces, num_sequences in plan_sequences(length_counts, 40):
        assert num_sequences > 0 and free_space == 40 - sum(pieces.elements()) >= 0
        assigned_counts += {
            length: count * num_sequences for length, count in pieces.items()
        }
    assert assigned_counts == length_counts


@pytest.mark.parametrize(
    ("lengths", "capacity"),
    [
        ([5, 4, 3, 3, 3, 2] * 6, 10),
        ([10, 6, 6, 4, 4, 3, 3, 3, 1] * 4 + [11, 3, 3, 3, 8, 8, 4] * 9, 20),
    ],
    ids=["pairs", "triples"],
)
def test_exact_fit_uses_fewer_sequences_than_best_fit(lengths, capacity):
    assert count_planned_sequences(lengths, capacity) < best_fit_decreasing(
        lengths, capacity
    )


def test_short_pieces_fill_existing_sequences_first():
    assert count_planned_sequences([1500] * 100 + [512] * 100, 2048) == 100


def test_lognormal_lengths_pack_with_minimal_padding():
    rng = random.Random(0)
    lengths = [1 + int(rng.lognormvariate(6.3, 1)) % 2048 for _ in range(20_000)]
    assert count_planned_sequences(lengths, 2048) <= min(
        best_fit_decreasing(lengths, 2048), sum(lengths) / 2046
    )


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packing_preserves_all_tokens_of_edge_case_documents(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 200)
    monkeypatch.setattr(tokenizing, "CHUNK_BYTES", 100)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).coalesce(1)
    packed_df = pack_pieces(
        tokenizing.tokenize_and_chunk(docs_df, tokenizer_path(name), 64), 64
    )
    pieces = collect_tuples(packed_df)
    assert_rows_equal(
        [piece[:5] for piece in pieces], reference_pieces(EDGE_CASE_DOCUMENTS, 64, name)
    )
    assert_contiguous_packing(packed_df, 64)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for *_, length, token_bytes, sequence_id, offset in pieces:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == token_bytes


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces_df = with_conflicting_columns(
        make_df(spark, "length int", (None,), (0,), (9,), (4,), (4,))
    )
    result_df = pack_pieces(pieces_df, 8).select(
        "length", "sequence_id", "offset", "rank"
    )
    unassigned = [(length, None, None, "clash") for length in (None, 0, 9)]
    assert_rows_equal(result_df, [*unassigned, (4, 0, 0, "clash"), (4, 0, 4, "clash")])


def test_job_matches_tokenizer_and_wastes_under_two_sequences(spark, folders):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_raw_rows(folders["tiny"], "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    result_df = queries.packed_sequences(spark, folders["tiny"])
    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    assert (
        assert_contiguous_packing(result_df, 2048)
        < sum(piece[3] for piece in expected) / 2048 + 2
    )
