"""Test context-mixing normalization and training, and check unigram counts against a reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import context_mixing
from swipewatch.llm.context_mixing import (
    ContextMixingModel,
    CostCache,
    Mixer,
    extract_events,
)
from swipewatch.llm.unigram import UnigramModel
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [generate_text(seed, 200) for seed in range(100, 200)]


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(
        create_documents_df(spark, make_document_rows(TRAINING_TEXTS))
    )


def build_counters(model):
    return context_mixing.Counters(model.short.value, model.buckets.toArrow())


def bits_per_byte(model, parameters, texts):
    return (
        Mixer(build_counters(model), parameters)
        .costs(extract_events(pa.array(texts))[0])
        .mean()
    )


def test_event_context_is_four_bytes_or_longer_within_word():
    events, counts = extract_events(pa.array(["  Ab\t\ncdefghijk ", ""]))
    event_bytes = [
        int(event).to_bytes(8, signed=True).lstrip(b"\0") for event in events
    ]
    assert counts.tolist() == [14, 1]
    assert event_bytes[0] == b"\xfe\xfe\xfe\xfea"
    assert event_bytes[6:10] == [b" cdef", b" cdefg", b" cdefgh", b" cdefghi"]
    assert event_bytes[12:] == [b"efghijk ", b"ijk \xff", b"\xfe\xfe\xfe\xfe\xff"]


def test_counts_each_training_bit_once_per_predictor(model):
    n_bits = 8 * sum(len(text.encode()) + 2 for text in TRAINING_TEXTS)
    bit_counts = [
        8 * predictor.totals[-1] for predictor in build_counters(model).predictors
    ]
    assert bit_counts == [n_bits] * len(context_mixing.ORDERS)


def test_seen_and_unseen_context_counts_match_reference(model):
    def get_keys(event, order):
        suffix = int(event) % 256 ** (order + 1)
        return [(bit, suffix >> 8 - bit, suffix >> 7 - bit & 1) for bit in range(8)]

    training_counts = Counter(extract_events(pa.array(TRAINING_TEXTS))[0].tolist())
    queries = extract_events(
        pa.array(
            [
                generate_text(1, 100),
                generate_text(2, 20, "de"),
                generate_text(3, 20, "ru"),
            ]
        )
    )[0]
    ((_, actual),) = build_counters(model).chunks(queries, len(queries))
    for order_index, order in enumerate(context_mixing.ORDERS):
        counts = Counter()
        for event, n in training_counts.items():
            counts.update(dict.fromkeys(get_keys(event, order), n))
        for value in (0, 1):
            expected = [
                counts[*key[:2], value]
                for event in queries
                for key in get_keys(event, order)
            ]
            assert actual[value, order_index].tolist() == expected


@pytest.mark.parametrize("max_common", [0, 500])
def test_bucketed_scores_match_unbucketed_scores(spark, monkeypatch, max_common):
    monkeypatch.setattr(context_mixing, "EVENTS_PER_BUCKET", 8000)
    monkeypatch.setattr(context_mixing, "USES_PER_SHARD", 500)
    model = ContextMixingModel.fit(
        create_documents_df(spark, make_document_rows(TRAINING_TEXTS)), max_common
    )
    assert model.n_buckets > 2
    texts = [
        *TRAINING_TEXTS[:2],
        generate_text(1, 300),
        generate_text(2, 50, "ru"),
        "\0" * 20,
        "",
    ]
    mixer = Mixer(build_counters(model), model.parameters)
    expected = [
        mixer.costs(extract_events(pa.array([text]))[0]).mean() for text in texts
    ]
    scored_rows = (
        model.score(create_documents_df(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx(
        expected, abs=1e-6
    )


def test_next_byte_probabilities_sum_to_one(model):
    mixer = Mixer(build_counters(model), model.parameters)
    for event in extract_events(pa.array([generate_text(1, 5), "unseen #!"]))[0]:
        costs = mixer.costs(event & ~0xFF | np.arange(256))
        assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-6)


def test_training_reduces_loss_and_separates_prose_from_noise(model):
    held_out = [generate_text(seed, 200) for seed in range(20)]
    loss = bits_per_byte(model, model.parameters, held_out)
    assert loss < 0.97 * bits_per_byte(model, Mixer.untrained(), held_out)
    assert loss < 2.3
    assert (
        bits_per_byte(model, model.parameters, [text[::-1] for text in held_out])
        > 2 * loss
    )


@pytest.mark.parametrize("table_bits", [0, 6, 20])
def test_cached_costs_match_mixer_despite_hash_collisions(model, table_bits):
    mixer = Mixer(build_counters(model), model.parameters)
    cache = CostCache(mixer, table_bits)
    for texts in (
        ["\0" * 20, ""],
        [generate_text(1, 12_000)],
        [generate_text(1, 50), "\0" * 20],
        [""],
    ):
        events, _ = extract_events(pa.array(texts))
        np.testing.assert_array_equal(cache.costs(events), mixer.costs(events))


def test_scores_are_independent_of_partitioning(spark, model, awkward, small_slices):
    refit_model = ContextMixingModel.fit(
        create_documents_df(spark, make_document_rows(TRAINING_TEXTS)).repartition(7)
    )
    assert_same_rows(
        refit_model.score(awkward.repartition(3)), model.score(awkward.coalesce(1))
    )


def test_scores_full_text_of_edge_case_rows(model, awkward):
    scored_rows = model.score(with_conflicting_columns(awkward, "score")).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        n_bytes = (
            sum(len(word.encode()) + 1 for word in tokenize_lowercase(row.text)) + 1
        )
        assert row.score == pytest.approx(-row.bits_per_byte * n_bytes * math.log10(2))
        assert row.score < 0
        assert row.result == "mine"


def test_models_handle_empty_training_corpus(spark, nothing):
    docs_df = create_documents_df(spark, make_document_rows(["a b"]))
    mixing_model = ContextMixingModel.fit(nothing)
    unigram_model = UnigramModel.fit(nothing)
    row = unigram_model.score(docs_df, mixing_model.score).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        8,
    )


@pytest.mark.parametrize("max_common", [0, 40, 100_000])
def test_unigram_scores_match_reference(awkward, small_slices, max_common):
    training_rows = [row for row in EDGE_CASE_ROWS if row[2] == "en"]
    counts = Counter(
        token for row in training_rows for token in [*tokenize_lowercase(row[1]), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        freqs = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = math.fsum(math.log10((count + 0.1) / smoothed_total) for count in freqs)
        expected.append(
            (doc_id, len(freqs), np.count_nonzero(freqs), round(score, 4), "mine")
        )

    model = UnigramModel.fit(awkward.filter("lang = 'en'"), max_common)
    scored_df = model.score(
        with_conflicting_columns(awkward, "common", "rare", "word", "n", "n_known")
    )
    columns = ["doc_id", "n_tokens", "n_known", "round(base_score, 4)", "common"]
    assert_same_rows(scored_df.selectExpr(columns), expected)
