"""A bit-level language model using logistic context mixing (after Mahoney, 2005).

Each predictor counts the bits that follow contexts of a given order. A mixer computes a weighted
sum of their logits, with a gate selecting the weights by context confidence, and an adaptive
probability map (APM) refines the result. The mixer and APM are trained by online gradient descent.

An *event* is a byte and its context, packed into one long. The corpus is aggregated into event
counts, so the bit-level work scales with the number of distinct events rather than corpus size.

All counts are exact. Events are bucketed by context suffix, so each bucket holds the complete
counts for its higher-order contexts. The number of buckets grows with the corpus.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Annotator,
    MetricFunction,
    annotate,
    to_byte_array,
    merge_counts,
    to_list_array,
    logistic,
    materialize_by_slice,
    pack_buckets,
    splitmix64,
    slice_batches,
    flatten_column,
)
from swipewatch.llm.corpus import (
    unique_column_name,
    get_shuffle_partitions,
    flatten_struct,
    sanitized_text,
)
from swipewatch.session import materialize, eager_shuffle_cleanup

# Context length in bytes per predictor. Beyond BYTES_ACROSS_WORDS, only the current word is used.
ORDERS = (0, 1, 2, 3, 4, 5, 7)
BYTES_ACROSS_WORDS = 4

# Context bytes used as the bucket key. The alphabet size bounds the number of shorter contexts.
BUCKET_BYTES = 3
BUCKET_MASK = (1 << 8 * BUCKET_BYTES) - 1

# START and END are sentinel bytes that delimit a text and never occur in valid UTF-8.
SPACE, START, END = 0x20, 0xFE, 0xFF

PRIOR_COUNT = 0.25
CONFIDENCE_LEVELS = 12
N_GATES = (len(ORDERS) + 1) * CONFIDENCE_LEVELS * 2
MAP_KNOTS, MAX_LOGIT = 25, 12.0
N_WEIGHTS = N_GATES * len(ORDERS)

MIXER_RATE, MAP_RATE = 0.1, 0.02
EVENTS_PER_STEP = 512
EVENTS_PER_BUCKET = 1 << 18
EVENTS_PER_CHUNK = 1 << 11
EVENTS_PER_SEARCH = 1 << 14
EVENTS_PER_LOOKUP = 1 << 16
USES_PER_SHARD = 1 << 22
MAX_COMMON_EVENTS = 1 << 20
CACHE_BITS = 19

# Costs are summed as fixed-point integers so that totals do not depend on summation order.
UNITS_PER_BIT = 1 << 23


@dataclass(frozen=True)
class ContextMixingModel:
    """A distributed table of event counts, plus bounded-size state sent to every task."""

    buckets: DataFrame
    """Packed arrays of ``events`` and their counts ``n``, keyed by ``bucket``."""
    n_buckets: int
    short: Broadcast
    """Event counts grouped by the last ``BUCKET_BYTES`` bytes, for the low-order predictors."""
    parameters: np.ndarray
    common: Broadcast
    """The ``CommonCosts`` lookup table."""

    @classmethod
    def fit(
        cls, docs: DataFrame, max_common: int = MAX_COMMON_EVENTS
    ) -> ContextMixingModel:
        """Train on all documents. ``max_common`` caps a broadcast's size without affecting scores.

        Texts are normalized by collapsing whitespace and lowercasing A-Z. One mixer is trained
        per event bucket, and their parameters are averaged.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitized_text().alias("text"))
        partial_counts = texts.mapInArrow(_count_events, "event long, n long")
        # Events with the same context suffix share a bucket, so store them contiguously.
        suffix = F.shiftright("event", 8).bitwiseAND(BUCKET_MASK)
        counts = (
            partial_counts.repartition("event")
            .groupBy("event")
            .agg(F.sum("n").alias("n"))
        )
        with eager_shuffle_cleanup(spark):
            events = materialize_by_slice(counts.sortWithinPartitions(suffix), "events")
            n_buckets = events.count() // EVENTS_PER_BUCKET + 1
            buckets = materialize(_bucket_events(events, n_buckets), "event-buckets")
        short = spark.sparkContext.broadcast(_count_short_orders(events))
        parameters = _train_mixer(buckets, n_buckets, short)
        min_count = _find_common_count_threshold(events, max_common)
        common = _compute_common_costs(
            buckets, n_buckets, short, parameters, min_count
        ).table
        return cls(
            buckets, n_buckets, short, parameters, spark.sparkContext.broadcast(common)
        )

    def score(
        self, docs: DataFrame, *annotators: Annotator, keep_text: bool = True
    ) -> DataFrame:
        """Add ``score`` (log10 probability) and ``bits_per_byte`` columns for each text.

        Common events use a map-side lookup, and only the rest are shuffled to their buckets.
        Any extra ``annotators`` run in the same pass over the texts.

        Scoring does not update the model, so each score depends only on its own text. An empty
        text is scored on its end marker. A model fitted on no documents costs eight bits per byte.
        """
        key, struct_col, rare_col = (
            unique_column_name(docs, name) for name in ("row_key", "coded", "rare_cost")
        )
        annotated = annotate(docs, self._common_events(struct_col), *annotators)
        keyed = annotated.withColumn(key, F.monotonically_increasing_id())
        with eager_shuffle_cleanup(docs.sparkSession):
            df = materialize_by_slice(
                keyed if keep_text else keyed.drop("text"), "coded"
            )
            costs = self._costs_in_buckets(
                df.select(F.col(key).alias("key"), f"{struct_col}.others")
            )
            costs = materialize_by_slice(costs.toDF(key, rare_col), "rare-costs")
        pruned = df.withColumn(struct_col, F.col(struct_col).dropFields("others"))
        bits = (
            F.col(struct_col)["cost"] + F.coalesce(rare_col, F.lit(0))
        ) / UNITS_PER_BIT
        result = F.struct(
            (-bits * math.log10(2)).alias("score"),
            (bits / F.col(struct_col)["n_bytes"]).alias("bits_per_byte"),
        )
        return flatten_struct(
            pruned.join(costs, key, "left")
            .withColumn(struct_col, result)
            .drop(key, rare_col),
            struct_col,
        )

    def _common_events(self, name: str) -> Annotator:
        """Build an annotator for a text's event count, common-event cost and remaining events."""
        common = self.common

        def start_task() -> MetricFunction:
            # A reused worker may still hold the tables of an earlier model.
            gc.collect()
            return compute_metrics

        def compute_metrics(texts: pa.Array) -> dict[str, pa.Array]:
            events, n_bytes = extract_events(texts)
            costs, misses = CommonCosts(common.value).look_up(events)
            ends = np.cumsum(n_bytes)
            fields = {
                "n_bytes": n_bytes,
                "cost": np.add.reduceat(costs, ends - n_bytes),
                "others": to_list_array(
                    events[misses], np.diff(misses.searchsorted(ends), prepend=0)
                ),
            }
            return {name: pa.record_batch(fields).to_struct_array()}

        schema = f"{name} struct<n_bytes: long, cost: long, others: array<long>>"
        return Annotator(schema, start_task)

    def _costs_in_buckets(self, rows: DataFrame) -> DataFrame:
        """Compute the total ``cost`` of the events in ``others`` for each ``key``.

        Each task loads one bucket's counts at a time and streams the events to be scored. If there
        are many lookups per bucket, they are sharded and the counts are replicated to each shard.
        """
        n_buckets = self.n_buckets
        short = self.short
        parameters = self.parameters
        n_lookups = rows.agg(F.sum(F.size("others"))).first()[0] or 0
        n_shards = n_lookups // (n_buckets * USES_PER_SHARD) + 1

        def pack_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                events = batch["others"].flatten().to_numpy()
                keys = (
                    batch["key"]
                    .take(pc.list_parent_indices(batch["others"]))
                    .to_numpy()
                )
                shards = splitmix64(keys.view(np.uint64)).view(np.int64) % n_shards
                buckets = shards * n_buckets + assign_buckets(events, n_buckets)
                yield pack_buckets(buckets, events=events, keys=keys)

        def split_by_sort_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            sort_keys = 2 * batch["bucket"].to_numpy() + batch["is_use"].to_numpy(False)
            _, starts, lengths = np.unique(
                sort_keys, return_index=True, return_counts=True
            )
            return map(batch.slice, starts.tolist(), lengths.tolist())

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (chunk for batch in batches for chunk in split_by_sort_key(batch))
            for _, bucket_chunks in groupby(
                chunks, lambda chunk: chunk["bucket"][0].as_py()
            ):
                count_batches, cache = [], None
                for chunk in bucket_chunks:
                    if not chunk["is_use"][0].as_py():
                        count_batches.append(chunk)
                        continue
                    if cache is None:
                        bucket = pa.Table.from_batches(count_batches, chunk.schema)
                        cache = CostCache(
                            Mixer(Counters(short.value, bucket), parameters)
                        )
                    costs = _to_fixed_point(
                        cache.costs(chunk["events"].flatten().to_numpy())
                    )
                    keys = chunk["keys"].flatten().to_numpy()
                    starts = np.flatnonzero(np.diff(keys, prepend=-1))
                    sums = np.add.reduceat(costs, starts)
                    yield pa.record_batch({"key": keys[starts], "n": sums})

        lookups = rows.mapInArrow(
            pack_lookups, "bucket long, events array<long>, keys array<long>"
        )
        replica_ids = F.sequence(
            "bucket", F.lit(n_shards * n_buckets - 1), F.lit(n_buckets)
        )
        counts = self.buckets.withColumn("bucket", F.explode(replica_ids))
        combined = counts.unionByName(lookups, allowMissingColumns=True)
        partitioned = _repartition_by_bucket(
            combined.withColumn("is_use", F.isnotnull("keys")), n_shards * n_buckets
        )
        partial_costs = partitioned.sortWithinPartitions("bucket", "is_use").mapInArrow(
            lambda batches: merge_counts(score_partition(batches)), "key long, n long"
        )
        return partial_costs.groupBy("key").agg(F.sum("n").alias("cost"))


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the events of all texts and the event count per text.

    A text is encoded as its words, each followed by a space, and then an end marker. Each event
    stores the predicted byte in the least significant position and its context in the higher bytes.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, _ = to_byte_array(
        pc.binary_join_element_wise(bytes([START] * 7), lowercased, b" \xff", b"")
    )
    data = np.where((data >= 0x09) & (data <= 0x0D), np.uint8(SPACE), data)
    is_boundary = (data == SPACE) | (data == START)
    keep_mask = (data != SPACE) | ~np.roll(is_boundary, 1)
    data = data[keep_mask]
    is_boundary = is_boundary[keep_mask]

    windows = np.ndarray(len(data) - 7, ">u8", data, strides=1).astype(np.uint64)
    n_masked_bytes = np.zeros(len(windows), np.uint8)
    in_word = np.ones(len(windows), bool)
    for lag in range(1, 7):
        in_word &= ~is_boundary[7 - lag : -lag]
        if lag >= BYTES_ACROSS_WORDS:
            n_masked_bytes += ~in_word
    windows &= ~np.uint64(0) >> (8 * n_masked_bytes)
    is_event = data[7:] != START
    ends = np.flatnonzero(data[7:][is_event] == END)
    return windows[is_event].view(np.int64), np.diff(ends, prepend=-1)


def extract_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight bits of each event's byte, and each bit's prefix with a leading 1."""
    prefixes = (events[:, None] & 0xFF | 0x100) >> np.arange(7, -1, -1)
    return (prefixes & 1).ravel(), (prefixes >> 1).ravel()


def assign_buckets(events: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket that holds the counts for each event's higher-order contexts."""
    suffixes = (events >> 8) & BUCKET_MASK
    return splitmix64(suffixes.view(np.uint64)).view(np.int64) % n_buckets


class Predictor:
    """Next-bit counts for all contexts of one order.

    Keys are sorted by context and next byte, so bytes that share a bit prefix are contiguous
    and their count is the difference of two cumulative sums in ``totals``.
    """

    def __init__(self, order: int, events: np.ndarray, occurrences: np.ndarray) -> None:
        self._mask = np.uint64((1 << 8 * (order + 1)) - 1).view(np.int64)
        self._keys, inverse = np.unique(events & self._mask, return_inverse=True)
        self.totals = np.append(0.0, np.cumsum(np.bincount(inverse, occurrences)))

    def counts(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of zeros (row 0) and ones (row 1) for the context of each event bit."""
        query_keys, inverse = np.unique(events & self._mask, return_inverse=True)
        low = self.totals[self._keys.searchsorted(query_keys & ~0xFF)]
        high = self.totals[self._keys.searchsorted(query_keys | 0xFF, "right")]
        counts = np.empty((2, len(query_keys), 8), np.float32)
        for bit in range(8):
            bit_mask = 0x80 >> bit
            middle = self.totals[
                self._keys.searchsorted(query_keys & -bit_mask | bit_mask)
            ]
            counts[0, :, bit], counts[1, :, bit] = middle - low, high - middle
            is_one = query_keys & bit_mask != 0
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse, axis=1).reshape(2, -1)


class Counters:
    """Predictors for all orders, with exact counts for every context in the given buckets."""

    def __init__(self, short: pa.Table, buckets: pa.Table) -> None:
        short_counts = short["end"].to_numpy(), short["n"].to_numpy()
        bucket_counts = flatten_column(buckets, "events"), flatten_column(buckets, "n")
        self.predictors = [
            Predictor(order, *(short_counts if order < BUCKET_BYTES else bucket_counts))
            for order in ORDERS
        ]

    def chunks(
        self, events: np.ndarray, size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of at most ``size`` events with their zero/one counts by predictor and bit."""
        for offset in range(0, len(events), EVENTS_PER_SEARCH):
            batch = events[offset : offset + EVENTS_PER_SEARCH]
            order_counts = [predictor.counts(batch) for predictor in self.predictors]
            for start in range(0, len(batch), size):
                stop = min(start + size, len(batch))
                counts = np.stack(
                    [arr[:, 8 * start : 8 * stop] for arr in order_counts], axis=1
                )
                yield slice(offset + start, offset + stop), counts


class Mixer:
    """Gated mixer and adaptive probability map, with ``parameters`` stored in one flat array."""

    def __init__(self, counters: Counters, parameters: np.ndarray) -> None:
        self._counters = counters
        self._weights = parameters[:N_WEIGHTS].reshape(len(ORDERS), N_GATES)
        self._map = parameters[N_WEIGHTS:]
        self._squares = np.full(len(parameters), 1e-2)
        self.parameters = parameters

    @staticmethod
    def untrained() -> np.ndarray:
        """Return the initial parameters: uniform mixer weights and an identity APM."""
        return np.concatenate(
            [np.full(N_WEIGHTS, 1 / len(ORDERS)), np.zeros(256 * MAP_KNOTS)]
        )

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode each event's byte."""
        costs = np.empty(len(events))
        for chunk, counts in self._counters.chunks(events, EVENTS_PER_CHUNK):
            bits, prefixes = extract_bits(events[chunk])
            *_, mixed = self._mix(*counts)
            *_, refined = self._refine(mixed, prefixes)
            error_logits = np.clip(
                refined * (1 - 2 * bits), -2 * MAX_LOGIT, 2 * MAX_LOGIT
            )
            costs[chunk] = np.log2(1 + np.exp(error_logits)).reshape(-1, 8).sum(axis=1)
        return costs

    def learn(self, events: np.ndarray, occurrences: np.ndarray) -> None:
        """Train for one epoch over the events, in the given order."""
        for chunk, counts in self._counters.chunks(events, EVENTS_PER_STEP):
            self._step(events[chunk], occurrences[chunk], counts)

    def _step(
        self, events: np.ndarray, occurrences: np.ndarray, counts: np.ndarray
    ) -> None:
        """Take one Adagrad step, predicting each bit from leave-one-out counts."""
        bits, prefixes = extract_bits(events)
        zeros, ones = counts
        targets = bits.astype(np.float32)
        inputs, gates, mixed = self._mix(zeros - (1 - targets), ones - targets)
        knots, fraction, refined = self._refine(mixed, prefixes)

        weights = np.repeat(occurrences, 8).astype(np.float64)
        error = (
            (bits - logistic(mixed))
            * weights
            / (np.bincount(gates, weights)[gates] + 8)
        )
        map_error = (
            (bits - logistic(refined))
            * weights
            / (np.bincount(knots, weights)[knots] + 8)
        )
        gradient = np.concatenate(
            [
                *(np.bincount(gates, error * row, N_GATES) for row in inputs),
                np.bincount(knots, map_error * (1 - fraction), len(self._map))
                + np.bincount(knots + 1, map_error * fraction, len(self._map)),
            ]
        )
        self._squares += gradient**2
        step = gradient / np.sqrt(self._squares)
        self.parameters[:N_WEIGHTS] += MIXER_RATE * step[:N_WEIGHTS]
        self.parameters[N_WEIGHTS:] += MAP_RATE * step[N_WEIGHTS:]

    def _mix(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the predictor logits, gate index and mixed logit for each bit."""
        inputs = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        n_matched = (zeros + ones > 0).sum(axis=0)
        longest_match = np.maximum(n_matched - 1, 0) * len(n_matched) + np.arange(
            len(n_matched)
        )
        n_zeros = zeros.take(longest_match)
        n_ones = ones.take(longest_match)
        confidence = np.minimum(np.frexp(n_zeros + n_ones)[1], CONFIDENCE_LEVELS - 1)
        gates = (n_matched * CONFIDENCE_LEVELS + confidence) * 2 + (
            n_zeros * n_ones == 0
        )
        return inputs, gates, (inputs * self._weights.take(gates, axis=1)).sum(axis=0)

    def _refine(
        self, mixed: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the APM, returning the lower knots, interpolation fractions and refined logits."""
        position = np.clip((mixed / MAX_LOGIT + 1) / 2, 0, 1 - 1e-9) * (MAP_KNOTS - 1)
        lower_knot = position.astype(np.int64)
        knots = prefixes * MAP_KNOTS + lower_knot
        fraction = position - lower_knot
        return (
            knots,
            fraction,
            mixed + self._map[knots] * (1 - fraction) + self._map[knots + 1] * fraction,
        )


class CostCache:
    """Fixed-size, direct-mapped cache of a mixer's event costs."""

    def __init__(self, mixer: Mixer, table_bits: int = CACHE_BITS) -> None:
        self._mixer = mixer
        self._table = np.empty(
            1 << table_bits, [("event", np.int64), ("cost", np.float64)]
        )
        # -1 (all END bytes) is never a valid event, so it marks an empty slot.
        self._table["event"] = -1

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the same result as ``Mixer.costs``, using cached values where available."""
        costs = np.empty(len(events))
        for start in range(0, len(events), EVENTS_PER_LOOKUP):
            chunk = slice(start, start + EVENTS_PER_LOOKUP)
            costs[chunk] = self._look_up(events[chunk])
        return costs

    def _look_up(self, events: np.ndarray) -> np.ndarray:
        slots = splitmix64(events.view(np.uint64)).view(np.int64) & (
            len(self._table) - 1
        )
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["event"] != events)
        new_events, inverse = np.unique(events[misses], return_inverse=True)
        entries["event"][misses] = events[misses]
        entries["cost"][misses] = self._mixer.costs(new_events)[inverse]
        self._table.put(slots[misses], entries.take(misses))
        return entries["cost"]


@dataclass(frozen=True)
class CommonCosts:
    """Hash table of costs for frequent events. On a collision, the most frequent event is kept."""

    table: np.ndarray

    @classmethod
    def of(
        cls, events: np.ndarray, occurrences: np.ndarray, costs: np.ndarray
    ) -> CommonCosts:
        table = np.zeros(
            2 << len(events).bit_length(), [("event", np.int64), ("cost", np.int64)]
        )
        # -1 (all END bytes) is never a valid event, so it marks an empty slot.
        table["event"] = -1
        common = cls(table)
        order = np.argsort(-occurrences)
        slots, first_idx = np.unique(common._slots(events[order]), return_index=True)
        table["event"][slots], table["cost"][slots] = (
            events[order[first_idx]],
            costs[order[first_idx]],
        )
        return common

    def look_up(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's fixed-point cost (zero on a miss) and the indices of the misses."""
        costs = np.empty(len(events), np.int64)
        is_hit = np.empty(len(events), bool)
        for start in range(0, len(events), EVENTS_PER_LOOKUP):
            chunk = slice(start, start + EVENTS_PER_LOOKUP)
            entries = self.table.take(self._slots(events[chunk]))
            is_hit[chunk] = entries["event"] == events[chunk]
            costs[chunk] = entries["cost"] * is_hit[chunk]
        return costs, np.flatnonzero(~is_hit)

    def _slots(self, events: np.ndarray) -> np.ndarray:
        return splitmix64(events.view(np.uint64)).view(np.int64) & (len(self.table) - 1)


def _to_fixed_point(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits * UNITS_PER_BIT).astype(np.int64)


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        events, counts = np.unique(extract_events(batch["text"])[0], return_counts=True)
        return pa.record_batch({"event": events, "n": counts})

    return merge_counts(map(count_batch, slice_batches(batches)))


def _bucket_events(events: DataFrame, n_buckets: int) -> DataFrame:
    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_events = batch["event"].to_numpy()
        return pack_buckets(
            assign_buckets(batch_events, n_buckets),
            events=batch_events,
            n=batch["n"].to_numpy(),
        )

    schema = "bucket long, events array<long>, n array<long>"
    return events.mapInArrow(lambda batches: map(pack_batch, batches), schema)


def _repartition_by_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    n_partitions = 4 * min(n_buckets, get_shuffle_partitions(rows.sparkSession))
    return rows.repartition(n_partitions, "bucket")


def _count_short_orders(events: DataFrame) -> pa.Table:
    suffix = F.col("event").bitwiseAND(BUCKET_MASK).alias("end")
    return events.groupBy(suffix).agg(F.sum("n").alias("n")).toArrow()


def _train_mixer(buckets: DataFrame, n_buckets: int, short: Broadcast) -> np.ndarray:
    """Train a mixer per bucket for one epoch in context-hash order, then average the parameters."""

    def train_bucket(bucket: pa.Table) -> pa.Table:
        events = flatten_column(bucket, "events")
        counts = flatten_column(bucket, "n")
        order = np.lexsort([events, splitmix64(events.view(np.uint64) >> np.uint64(8))])
        mixer = Mixer(Counters(short.value, bucket), Mixer.untrained())
        mixer.learn(events[order], counts[order])
        return pa.table(
            {"index": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    grouped = _repartition_by_bucket(buckets, n_buckets).groupBy("bucket")
    bucket_parameters = grouped.applyInArrow(train_bucket, "index long, value double")
    # Average as decimals so that the result does not depend on summation order.
    mean = F.avg(F.col("value").cast("decimal(18, 9)")).cast("double").alias("value")
    means = bucket_parameters.groupBy("index").agg(mean).toArrow()
    parameters = Mixer.untrained()
    parameters[means["index"].to_numpy()] = means["value"].to_numpy()
    return parameters


def _find_common_count_threshold(events: DataFrame, max_common: int) -> float:
    """Return a count threshold that at most ``max_common`` events meet."""
    histogram = (
        events.groupBy(F.floor(4 * F.log2("n"))).agg(F.min("n"), F.count("*")).collect()
    )
    threshold, n_events = math.inf, 0
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        n_events += bin_size
        if n_events <= max_common:
            threshold = bin_min
    return threshold


def _compute_common_costs(
    buckets: DataFrame,
    n_buckets: int,
    short: Broadcast,
    parameters: np.ndarray,
    least: float,
) -> CommonCosts:
    """Precompute the costs of events that occur at least ``least`` times."""

    def score_bucket(bucket: pa.Table) -> pa.Table:
        events = flatten_column(bucket, "events")
        counts = flatten_column(bucket, "n")
        events = events[counts >= least]
        counts = counts[counts >= least]
        costs = Mixer(Counters(short.value, bucket), parameters).costs(events)
        return pa.table({"event": events, "n": counts, "cost": _to_fixed_point(costs)})

    grouped = _repartition_by_bucket(buckets, n_buckets).groupBy("bucket")
    table = grouped.applyInArrow(
        score_bucket, "event long, n long, cost long"
    ).toArrow()
    return CommonCosts.of(*(column.to_numpy() for column in table.columns))
