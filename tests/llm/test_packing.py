"""Packed sequences contain every token ID exactly once, with little padding."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipewatch.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from swipewatch.llm.vocabularies import WORD_BPE
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)


def encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(PackingConfig(capacity=10, max_padding=10), limit=2)
    assert get_piece_lengths(packer.place_all(make_pieces([5, 7, 2, 6]))) == [[7, 2]]
    assert get_piece_lengths(packer.fullest_first) == [[6], [5]]


@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 3))
def test_packer_bounds_open_windows_and_padding(lengths, max_open_windows, max_padding):
    packer, closed_windows = (
        BestFitPacker(
            PackingConfig(capacity=32, max_padding=max_padding), max_open_windows
        ),
        [],
    )
    for piece in make_pieces(lengths):
        closed_windows += packer.place_all([piece])
        assert len(packer.fullest_first) <= max_open_windows
    closed_windows += packer.close()
    pieces = [piece for window in closed_windows for piece in window.pieces]
    token_positions = [
        (piece.doc_id, piece.start + n) for piece in pieces for n in range(piece.length)
    ]
    assert sorted(token_positions) == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 <= window.room < 32 for window in closed_windows)
    assert sum(window.room > max_padding for window in closed_windows) <= 1


@pytest.mark.parametrize("tokenizer", [WORD_BPE, "byte_bpe_50k.json"])
def test_round_trip(spark, small_slices, tokenizer):
    edge_case_text = (
        "It's A.B, don't. <|endoftext|> <|ENDOFTEXT|> ΟΔΟΣ İz J̌. ́a ß, x y a., 3.5,"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        *[generate_text(n, 3 * n, "de").title() + "." for n in range(90)],
    ]
    config = PackingConfig(capacity=512, open_windows=3)
    pieces_df = pack_documents(
        create_documents_df(spark, make_document_rows(texts)).repartition(18),
        tokenizer,
        config,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 512).collect()
    }

    token_ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        sequence = sequences[piece.sequence_id]
        assert piece.start == len(token_ids_by_doc[piece.doc_id])
        assert piece.offset in sequence.offsets
        token_ids_by_doc[piece.doc_id] += decode_token_ids(sequence)[
            piece.offset : piece.offset + piece.length
        ]
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(token_ids_by_doc.values()) == list(map(encoder(tokenizer), texts))
    assert sequence_lengths == {
        sequence_id: row.length for sequence_id, row in sequences.items()
    }
    assert {len(decode_token_ids(row)) for row in sequences.values()} <= {
        2**n for n in range(10)
    }
    assert (
        sum(length < 512 - config.max_padding for length in sequence_lengths.values())
        <= 2
    )


def test_packs_every_edge_case_row(awkward):
    pieces = pack_documents(
        with_conflicting_columns(awkward, "ids", "start", "merge")
    ).collect()
    encode = encoder(WORD_BPE)
    expected = Counter(
        (row[0], token) for row in EDGE_CASE_ROWS for token in encode(row[1])
    )
    assert (
        Counter(
            (row.doc_id, token) for row in pieces for token in decode_token_ids(row)
        )
        == expected
    )
