"""Test language identification and check lattice sums against brute-force segmentation."""

import math

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm.language_id import BYTE_FACTOR, LanguageIdentifier, Lattice, Trie
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b" a",
    b"ab",
    b"bab",
    b"abab",
    "é".encode(),
]
WORDS = ["a", "abab", "bébabab", "bbbb"]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def make_labelled_rows(seeds, n_words):
    return [
        (n, generate_text(n, n_words, lang), lang, None, None)
        for lang in SYLLABLES
        for n in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        create_documents_df(spark, make_labelled_rows(range(20), 50))
    )


def test_forward_backward_matches_brute_force():
    trie = Trie.of(PIECES)
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    counts = np.array([1, 2, 3, 4])
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts, strict=True):
        paths = [
            (path, probs[path].prod())
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, count * prob / likelihoods[-1])

    lattice = Lattice(pa.array(WORDS), trie)
    weights = probs * BYTE_FACTOR**trie.lengths
    assert lattice.log_likelihoods(weights[:, None])[:, 0] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(weights, counts) == pytest.approx(expected_counts)


def test_short_unseen_texts_are_identified(spark, identifier, small_slices):
    docs_df = create_documents_df(spark, make_labelled_rows(range(100, 200), 4))
    rows = identifier.identify(
        docs_df.selectExpr("upper(text) AS text", "lang")
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and row.score > 0.5 for row in rows]) > 0.98
    )


def test_unknown_script_scores_near_zero(spark, identifier):
    row = identifier.identify(
        create_documents_df(spark, make_document_rows(["ελληνικό κείμενο χωρίς νόημα"]))
    ).first()
    assert row.lang_pred in SYLLABLES
    assert row.score < 0.01


def test_handles_edge_case_rows(awkward):
    docs_df = with_conflicting_columns(awkward, "score", "lang_pred", "word")
    rows = LanguageIdentifier.fit(docs_df).identify(docs_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("en", "de") if has_letter else ("und",))
        assert math.isfinite(row.score) and 0 <= row.score <= has_letter


def test_predicts_undetermined_without_training_data(awkward, nothing):
    predictions_df = LanguageIdentifier.fit(nothing).identify(awkward)
    assert predictions_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]
