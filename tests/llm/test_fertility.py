"""Test that fertility metrics match per-text tokenization and that bands flag low-quality text."""

import math
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

from swipewatch.llm import fertility
from swipewatch.llm.batches import annotate
from swipewatch.llm.vocabularies import PIECE_BPE
from swipewatch.session import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
    words,
)


def detect_fertility_faults(spark, docs_df):
    metrics_df = materialize(
        annotate(docs_df, fertility.build_fertility_annotator(spark)), "measured"
    )
    return fertility.with_band_violations(metrics_df, fertility.fit_bands(metrics_df))


def test_metrics_match_full_text_tokenization(spark, small_slices):
    model_path = Path(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    texts = [
        generate_text(1, 700),
        generate_text(2, 30, "ru"),
        "la " * 300,
        "ᚠᚢᚦ runes ᚨᚱᚲ",
        "天地 玄黄",
    ]
    docs_df = create_documents_df(spark, make_document_rows(texts)).coalesce(1)
    rows = annotate(
        docs_df, fertility.build_fertility_annotator(spark, [PIECE_BPE])
    ).collect()
    assert [row.script for row in rows] == [
        "Latin",
        "Cyrillic",
        "Latin",
        "Other",
        "Han",
    ]
    for row in rows:
        ids = model.encode(" ".join(words(row.text)))
        blocks = [ids[start : start + 128] for start in range(0, len(ids), 128)]
        bits = sum(
            n * math.log2(len(block) / n)
            for block in blocks
            for n in Counter(block).values()
        )
        assert row.chars_per_token == pytest.approx(
            len("".join(words(row.text))) / len(ids)
        )
        assert row.fallback_share == pytest.approx(
            sum(map(model.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(bits / len(ids), abs=1e-9)


def test_fits_bands_per_language_with_script_fallback(spark):
    english = "The people of this country have always thought that their children should learn"
    rotations = [
        " ".join(words(english)[n % 7 :] + words(english)[: n % 7]) for n in range(40)
    ]
    # Synthetic low-quality texts.
    runes = " ".join(chr(0x16A0 + n % 60) * 2 + "ing" for n in range(60))
    repetitive = "ein ich " * 60
    rows = [
        *make_document_rows(rotations, "en"),
        *make_document_rows(
            [generate_text(n, 120, "de") for n in range(200)], "de", first_id=100
        ),
        (900, generate_text(0, 120, "de"), "en", None, None),
        (901, runes, "de", None, None),
        (902, repetitive, "de", None, None),
        (903, repetitive, None, None, None),
        (904, generate_text(0, 120, "de"), "rare", None, None),
        (905, generate_text(0, 120, "ru"), "de", None, None),
    ]
    flagged_df = detect_fertility_faults(
        spark, create_documents_df(spark, rows)
    ).filter("size(faults) > 0")
    violations = dict(flagged_df.select("doc_id", "faults").collect())
    assert sorted(violations) == [900, 901, 902, 903]
    assert "chars_per_token" in violations[900]
    assert "fallback_share" in violations[901]
    assert "token_evenness" in violations[902]


def test_handles_million_character_word(spark):
    docs_df = create_documents_df(spark, make_document_rows(["ab" * 600_000]))
    assert (
        annotate(docs_df, fertility.build_fertility_annotator(spark))
        .first()
        .token_evenness
        < 0.1
    )


def test_handles_edge_case_rows(spark, awkward):
    rows = detect_fertility_faults(
        spark, with_conflicting_columns(awkward, "script", "faults", "group", "own")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.group, row.own) for row in rows} == {("mine", "mine")}
    blank_results = {
        (row.script, row.chars_per_token, *row.faults)
        for row in rows
        if not words(row.text)
    }
    assert blank_results == {("None", 0, "chars_per_token")}
