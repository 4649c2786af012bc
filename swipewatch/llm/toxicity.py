"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms adds the dot product of
their vectors. Unlike a linear model, this can count an insult only when a group is also mentioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Annotator,
    WordIndex,
    annotate,
    merge_counts,
    to_list_array,
    logistic,
    slice_batches,
    hash_strings,
)
from swipewatch.llm.corpus import sanitized_text
from swipewatch.session import materialize

# Each word yields itself and its prefixes of these lengths as terms, so inflections share weights.
STEM_LENGTHS = (4, 5, 6, 7)
ROWS_PER_STEP = 128

# Regularization multiplier for the latent factors, since there are far more pairs than terms.
FACTOR_PENALTY = 8
# Initial value of the accumulated gradient norm, which keeps the first updates small.
PRIOR_GRADIENT = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The examples take ``max_examples * 2 * n_terms`` bits of memory."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on, sampled by the hash of their id."""
    n_terms: int = 1024
    """Number of terms to select by each criterion: chi-squared score and document frequency."""
    rank: int = 8
    steps: int = 1000
    rate: float = 1.0
    penalty: float = 0.05
    """L1 regularization strength. Training divides it by the square root of the example count."""
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Second-order factorization machine that predicts log odds from term presence."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute logits for binary feature rows, summing pairwise interactions in linear time."""
        linear = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        return (
            self.bias
            + features @ linear
            + 0.5 * np.square(features @ self.factors).sum(axis=1)
        )

    @classmethod
    def fit(
        cls, packed_rows: np.ndarray, labels: np.ndarray, config: TrainingConfig
    ) -> FactorizationMachine:
        """Minimise the class-balanced log loss over bit-packed feature rows.

        Regularization zeroes out most terms; otherwise spurious interactions in a long text would
        outweigh its few informative terms. Factors cannot recover from zero, so their penalty
        applies only after a warm-up period.
        """
        rng = np.random.default_rng(config.seed)
        n_terms = 8 * packed_rows.shape[1]
        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        bias = _FtrlParameters(np.zeros((1, 1)), config.rate)
        weights = _FtrlParameters(np.zeros((n_terms, 1)), config.rate)
        factors = _FtrlParameters(
            rng.normal(0, 0.01, (n_terms, config.rank)), config.rate / 4
        )
        model = cls(bias.values[:, 0], weights.values[:, 0], factors.values)
        for step in range(config.steps if class_indices else 0):
            batch_indices = np.concatenate(
                [rng.choice(indices, ROWS_PER_STEP // 2) for indices in class_indices]
            )
            features = np.unpackbits(packed_rows[batch_indices], axis=1).astype(
                np.float32
            )
            errors = logistic(model.logits(features)) - labels[batch_indices].astype(
                np.float32
            )
            errors = errors[:, None] / len(batch_indices)
            weight_grad = features.T @ errors
            factor_sums = features @ factors.values
            factor_grad = (
                features.T @ (errors * factor_sums) - weight_grad * factors.values
            )
            penalty = config.penalty / math.sqrt(len(labels))
            bias.update(errors.sum(keepdims=True), 0)
            weights.update(weight_grad, penalty)
            factors.update(
                factor_grad, FACTOR_PENALTY * penalty * (4 * step > config.steps)
            )
        return model


class _FtrlParameters:
    """Parameters updated by FTRL-Proximal (McMahan et al., 2013) with row-wise group lasso."""

    def __init__(self, start: np.ndarray, learning_rate: float) -> None:
        self.values = start.astype(np.float32)
        self._rate, self._penalty = learning_rate, 0.0
        self._stiffness = np.full(
            (len(start), 1), PRIOR_GRADIENT / learning_rate, np.float32
        )
        self._pull = self._stiffness * self.values

    def update(self, gradient: np.ndarray, penalty: float) -> None:
        gradient_norm = np.linalg.norm(gradient, axis=1, keepdims=True)
        inverse_rate = np.hypot(self._stiffness, gradient_norm / self._rate)
        self._pull += (inverse_rate - self._stiffness) * self.values - gradient
        self._stiffness, self._penalty = inverse_rate, self._penalty + penalty
        row_norm = np.linalg.norm(self._pull, axis=1, keepdims=True) + 1e-12
        self.values[:] = (
            self._pull / inverse_rate * np.maximum(1 - self._penalty / row_norm, 0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the term hashes it uses as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents with a ``toxic`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Null labels and ids are ignored, conflicting labels resolve to 1, and texts are
        deduplicated. If there are no labels, all texts score 0.5.
        """
        examples = materialize(
            _sample_training_examples(docs, labels, config), "examples"
        )
        terms = _select_terms(examples, config.n_terms)

        def pack_terms(texts: pa.Array) -> dict[str, list[bytes]]:
            blocks = (
                np.packbits(block, axis=1)
                for block in _iter_presence_matrices(texts, terms)
            )
            return {"bits": [row.tobytes() for block in blocks for row in block]}

        packed_df = annotate(examples, Annotator("bits binary", lambda: pack_terms))
        table = packed_df.select("bits", "toxic").toArrow()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
        packed_rows = bits.reshape(len(table), -(-len(terms) // 8))
        model = FactorizationMachine.fit(packed_rows, table["toxic"].to_numpy(), config)
        active_indices = np.flatnonzero(
            ((model.weights != 0) | model.factors.any(axis=1))[: len(terms)]
        )
        pruned_model = FactorizationMachine(
            model.bias, model.weights[active_indices], model.factors[active_indices]
        )
        return cls(terms[active_indices], pruned_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 based only on the text. Empty texts use just the bias."""

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            blocks = (
                block.astype(np.float64)
                for block in _iter_presence_matrices(texts, self.terms)
            )
            logits = np.concatenate([self.machine.logits(block) for block in blocks])
            # Round for reproducibility: summation order varies with a row's position in its batch.
            return {"score": logistic(logits.round(9))}

        return annotate(docs, Annotator("score double", lambda: score_batch))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample at most ``max_examples`` distinct texts with their labels."""
    valid_labels = labels.where(
        F.col("toxic").cast("int").isin(0, 1) & F.isnotnull("doc_id")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id")
    sample_df = doc_labels.orderBy(sort_key, "doc_id").limit(config.max_examples)
    labelled_df = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_df.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _hash_terms(texts: pa.Array) -> tuple[WordIndex, np.ndarray]:
    """Return the lowercase alphanumeric words and a row of 32-bit term hashes per distinct word."""
    words = WordIndex.of(pc.utf8_lower(texts)).split_at(r"[^\pL\pM\pN]+")
    columns = [hash_strings(words.distinct)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        columns.append(
            (hash_strings(stems.dictionary) + np.uint64(length))[stems.indices]
        )
    return words, np.column_stack(columns).astype(np.uint32)


def _iter_presence_matrices(texts: pa.Array, terms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the binary document-term matrix in blocks of at most ``ROWS_PER_STEP`` texts."""
    words, hashes = _hash_terms(texts)
    term_indices = pd.Index(terms).get_indexer(hashes.ravel()).reshape(hashes.shape)
    columns, rows = words.expand(
        to_list_array(term_indices[term_indices >= 0], (term_indices >= 0).sum(axis=1))
    )
    for offset in range(0, len(texts), ROWS_PER_STEP):
        block = np.zeros((min(ROWS_PER_STEP, len(texts) - offset), len(terms)), bool)
        block_slice = slice(*np.searchsorted(rows, [offset, offset + ROWS_PER_STEP]))
        block[rows[block_slice] - offset, columns[block_slice]] = True
        yield block


def _select_terms(examples: DataFrame, n_terms: int) -> np.ndarray:
    """Select the top terms by chi-squared, plus the most frequent, which may help only in pairs."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, hashes = _hash_terms(batch["text"])
        term_doc_keys = np.sort(
            (hashes[words.ids].astype(np.int64) << 31 | words.rows[:, None]).ravel()
        )
        term_doc_keys = term_doc_keys[np.diff(term_doc_keys, prepend=-1) != 0]
        toxic = batch["toxic"].take(term_doc_keys & 0x7FFFFFFF)
        return pa.record_batch(
            {
                "term": term_doc_keys >> 31,
                "toxic": toxic,
                "n": np.ones_like(term_doc_keys),
            }
        )

    partial_counts = examples.mapInArrow(
        lambda batches: merge_counts(map(count_batch, slice_batches(batches))),
        "term long, toxic int, n long",
    )
    n = F.sum("n")
    n_toxic = F.sum(F.col("n") * F.col("toxic"))
    n_examples, toxic_rate = examples.agg(
        F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))
    ).first()
    association = F.pow(n_toxic - n * toxic_rate, 2) / (n * (n_examples + 1 - n))
    term_stats = partial_counts.groupBy("term").agg(
        n.alias("n"), association.alias("association")
    )
    candidates = materialize(term_stats.where(F.col("n") > 1), "terms")
    top_terms = [
        candidates.orderBy(F.desc(metric), "term").limit(n_terms)
        for metric in ("association", "n")
    ]
    return np.unique(
        top_terms[0].union(top_terms[1]).toArrow()["term"].to_numpy()
    ).astype(np.uint32)
