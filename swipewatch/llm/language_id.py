"""Language identification with unigram models that marginalize over all segmentations of a text.

All languages share one public subword vocabulary and differ only in their piece probabilities.
These are fitted by expectation maximization (EM), as in Kudo, "Subword Regularization" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    MAX_CACHE_ENTRIES,
    Annotator,
    MetricFunction,
    BatchCache,
    WordIndex,
    annotate,
    to_byte_array,
    merge_counts,
    map_batches,
    materialize_by_slice,
    slice_batches,
)
from swipewatch.llm.corpus import sanitized_text
from swipewatch.llm.vocabularies import PIECE_BPE, Vocabulary

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Smoothing weights for the pooled (all-language) distribution and the uniform distribution.
POOLED_SHARE, UNIFORM_SHARE = 1e-2, 1e-4

# Long words are scored in runs of at most RUN_BYTES bytes. A per-byte scale factor, chosen midway
# between the minimum probability and 1, keeps a run's sums from underflowing or overflowing.
RUN_BYTES, BYTE_FACTOR = 64, 3e4
WORDS_PER_LATTICE = 1 << 13
LANGUAGES_PER_PASS = 8


class Trie(NamedTuple):
    """A byte-level trie of vocabulary pieces. Node 0 is the root."""

    steps: pd.Index
    """The transition into each non-root node, encoded as ``256 * parent + byte``."""
    pieces: np.ndarray
    """The id of the piece ending at each node, or -1 if there is none."""
    lengths: np.ndarray
    """The length of each piece in bytes."""

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Trie:
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_ids = np.full(len(transitions) + 1, -1)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(
            pd.Index(list(transitions)),
            piece_ids,
            np.array([len(piece) for piece in pieces]),
        )


class Edges(NamedTuple):
    """A batch of lattice edges, at most one per run. Each is a piece spanning two positions."""

    runs: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space."""

    def __init__(self, words: pa.Array, trie: Trie) -> None:
        data, lengths = to_byte_array(
            pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
        )
        n_runs = -(-lengths // RUN_BYTES)
        self.first_runs = np.cumsum(n_runs) - n_runs
        self.words = np.repeat(np.arange(len(words)), n_runs)
        run_offsets = (
            np.arange(len(self.words)) - self.first_runs[self.words]
        ) * RUN_BYTES
        self.lengths = np.minimum(lengths[self.words] - run_offsets, RUN_BYTES)
        # A run of n bytes has n + 1 lattice positions, so position = byte offset + run index.
        self.lasts = np.cumsum(self.lengths + 1) - 1
        self.firsts = self.lasts - self.lengths
        self.edges: list[Edges] = []
        for offset in range(self.lengths.max()):
            runs = np.flatnonzero(self.lengths > offset)
            positions = self.firsts[runs] + offset
            nodes = np.zeros(len(runs), np.int64)
            width = 0
            while len(runs):
                nodes = trie.steps.get_indexer(256 * nodes + data[positions - runs]) + 1
                positions, width = positions + 1, width + 1
                pieces = trie.pieces[nodes]
                matched = np.flatnonzero(pieces >= 0)
                self.edges.append(
                    Edges(
                        runs[matched],
                        pieces[matched],
                        positions[matched] - width,
                        positions[matched],
                    )
                )
                active = np.flatnonzero((nodes > 0) & (positions < self.lasts[runs]))
                runs = runs[active]
                positions = positions[active]
                nodes = nodes[active]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward algorithm to get a log-likelihood per word and column of ``weights``."""
        forward = np.zeros((self.lasts[-1] + 1, weights.shape[1]))
        forward[self.firsts] = 1
        for _, pieces, starts, ends in self.edges:
            incoming = forward.take(starts, axis=0) * weights.take(pieces, axis=0)
            forward[ends] = forward.take(ends, axis=0) + incoming
        run_scores = np.log(forward[self.lasts]) - self.lengths[:, None] * np.log(
            BYTE_FACTOR
        )
        return np.add.reduceat(run_scores, self.first_runs)

    def expected_uses(self, weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Run forward-backward to get each piece's expected count over all segmentations."""
        forward, backward = np.zeros((2, self.lasts[-1] + 1))
        forward[self.firsts] = 1
        for _, pieces, starts, ends in self.edges:
            forward[ends] += forward[starts] * weights[pieces]
        backward[self.lasts] = word_counts[self.words] / forward[self.lasts]
        piece_counts = np.zeros(len(weights))
        for _, pieces, starts, ends in reversed(self.edges):
            outgoing = weights[pieces] * backward[ends]
            backward[starts] += outgoing
            np.add.at(piece_counts, pieces, forward[starts] * outgoing)
        return piece_counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with piece probabilities for up to ``MAX_LANGUAGES`` languages."""

    languages: list[str]
    log_priors: np.ndarray
    trie: Broadcast
    probabilities: Broadcast
    """One row per language, plus a final uniform row that represents all unknown languages."""

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: str = PIECE_BPE, n_iterations: int = 3
    ) -> LanguageIdentifier:
        """Fit on documents with a non-null ``lang``. Each iteration scans their distinct words."""
        sc = docs.sparkSession.sparkContext
        pieces = Vocabulary.open(docs.sparkSession, vocabulary).pieces()
        trie = sc.broadcast(tuple(Trie.of(pieces)))
        labelled = docs.select(
            F.col("lang").cast("string"), sanitized_text().alias("text")
        ).dropna()
        partial_counts = map_batches(
            labelled, _count_words, "lang string, word string, n long"
        )
        totals = partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        word_counts = materialize_by_slice(totals, "words")
        language_rows = (
            word_counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(row.lang for row in language_rows)

        piece_counts = np.ones((len(languages), len(pieces)))
        for _ in range(n_iterations):
            piece_counts = _compute_expected_counts(
                word_counts,
                languages,
                trie,
                sc.broadcast(_smooth_probabilities(piece_counts)),
            )
        language_totals = piece_counts.sum(axis=1)
        log_priors = np.log(
            np.append(language_totals / language_totals.sum(), UNIFORM_SHARE)
        )
        return cls(
            languages,
            log_priors,
            trie,
            sc.broadcast(_smooth_probabilities(piece_counts)),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely known language, ``lang_pred``, and its probability, ``score``.

        Text is lowercased and only letters are scored. Languages not seen in training score near 0.
        The result is ``und`` with score 0 if the text has no letters or the model has no languages.
        """
        return annotate(
            docs, Annotator("lang_pred string, score double", self._start_task)
        )

    def _start_task(self) -> MetricFunction:
        trie = Trie(*self.trie.value)
        weights = self.probabilities.value * BYTE_FACTOR**trie.lengths
        n_models = len(weights)
        weight_blocks = [
            np.ascontiguousarray(weights[start : start + LANGUAGES_PER_PASS].T)
            for start in range(0, n_models, LANGUAGES_PER_PASS)
        ]

        def score_words(words: pa.Array) -> pa.Array:
            scores = np.empty((len(words), n_models), np.float32)
            for start in range(0, len(words), WORDS_PER_LATTICE):
                chunk = slice(start, start + WORDS_PER_LATTICE)
                lattice = Lattice(words[chunk], trie)
                scores[chunk] = np.hstack(
                    [lattice.log_likelihoods(block) for block in weight_blocks]
                )
            return pa.FixedSizeListArray.from_arrays(scores.ravel(), n_models)

        score_cache = BatchCache(score_words, MAX_CACHE_ENTRIES // len(weight_blocks))
        labels = np.array([*self.languages, UNDETERMINED], object)

        def predict(texts: pa.Array) -> dict[str, np.ndarray]:
            words = _extract_letter_words(texts)
            word_scores = (
                score_cache(words.distinct).flatten().to_numpy().reshape(-1, n_models)
            )
            log_probs = (
                np.column_stack([words.total(column) for column in word_scores.T])
                + self.log_priors
            )
            is_classifiable = (words.counts > 0) & bool(self.languages)
            best_idx = log_probs[:, : max(len(self.languages), 1)].argmax(axis=1)
            relative_probs = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            score = relative_probs[
                np.arange(len(texts)), best_idx
            ] / relative_probs.sum(axis=1)
            return {
                "lang_pred": labels[np.where(is_classifiable, best_idx, -1)],
                "score": score * is_classifiable,
            }

        return predict


def _extract_letter_words(texts: pa.Array) -> WordIndex:
    """Tokenize texts into lowercase sequences of letters and their combining marks."""
    words = WordIndex.of(texts)
    lowercased = WordIndex(
        pc.utf8_lower(words.distinct), words.ids, words.rows, words.counts
    )
    return lowercased.split_at(r"^\PL+|[^\pL\pM]\PL*")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _extract_letter_words(batch["text"])
        languages = batch["lang"].dictionary_encode()
        pairs = (
            languages.indices.to_numpy().astype(np.int64)[words.rows] << 32 | words.ids
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        lang = languages.dictionary.take(pairs >> 32)
        word = words.distinct.take(pairs & 0xFFFFFFFF)
        return pa.record_batch({"lang": lang, "word": word, "n": counts})

    return merge_counts(map(count_batch, slice_batches(batches)))


def _smooth_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    """Convert per-language piece counts to smoothed probabilities and append a uniform row."""
    uniform = np.full(piece_counts.shape[1], 1 / piece_counts.shape[1])
    language_probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    pooled = language_probs.sum(axis=0) / max(len(language_probs), 1)
    background = POOLED_SHARE * pooled + UNIFORM_SHARE * uniform
    return np.vstack(
        [(1 - POOLED_SHARE - UNIFORM_SHARE) * language_probs + background, uniform]
    )


def _compute_expected_counts(
    word_counts: DataFrame,
    languages: list[str],
    broadcast_trie: Broadcast,
    probabilities: Broadcast,
) -> np.ndarray:
    """Run one E-step over the word counts and return the expected piece counts per language."""
    shape = len(languages), probabilities.value.shape[1]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*broadcast_trie.value)
        piece_counts = np.zeros(shape)
        weights = probabilities.value * BYTE_FACTOR**trie.lengths
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_idx = languages.index(lang.as_py())
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for start in range(0, len(lang_batch), WORDS_PER_LATTICE):
                    chunk = lang_batch.slice(start, WORDS_PER_LATTICE)
                    lattice = Lattice(chunk["word"], trie)
                    piece_counts[lang_idx] += lattice.expected_uses(
                        weights[lang_idx], chunk["n"].to_numpy()
                    )
        nonzero_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": piece_counts.ravel()[nonzero_indices]}
        )

    partial_counts = map_batches(
        word_counts.sortWithinPartitions("lang"), run_e_step, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(shape)
    piece_counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts
