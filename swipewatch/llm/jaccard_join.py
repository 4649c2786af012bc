"""An exact, size-aware Jaccard similarity self-join over shingle sets.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Small
sets are joined on their two-shingle subsets, large sets scan an inverted index of single shingles,
and the size boundary between the two is chosen to minimize estimated cost. Both use prefix
filtering: only a set's rarest shingles are indexed, enough to rule out false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.batches import materialize_by_slice
from swipewatch.llm.corpus import unique_column_name, sanitized_text
from swipewatch.llm.shingles import NO_SET, shared_shingles, with_set_ids
from swipewatch.operators.graph import connected_components
from swipewatch.operators.joins import lookup
from swipewatch.session import materialize, eager_shuffle_cleanup

# Shuffling one index entry costs about as much as scanning this many entries.
ENTRY_COST = 256
ENTRIES_PER_TILE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(f"cannot join by {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set must share with any matching set."""
        p, q = self.ratio.as_integer_ratio()
        return F.call_function("div", size * p + (q - 1), F.lit(q))

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match by sharing ``overlap`` shingles."""
        p, q = self.ratio.as_integer_ratio()
        return F.call_function("div", overlap.cast("long") * (p + q), F.lit(p)) - size

    def links(self, left: Column, right: Column) -> Column:
        """Return whether two arrays of distinct shingles meet the similarity threshold."""
        overlap = F.size(F.array_intersect(left, right))
        return (F.size(left) > 0) & (
            F.size(right) <= self.largest_partner(F.size(left), overlap)
        )


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: float | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and near-duplicate component.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``is_first`` flags
    that document. Sets of at least ``boundary`` shingles are treated as large, which affects only
    performance. Shingles and sets are compared by 64-bit hashes.

    A text without words has no shingles and no matches. Rows with the same id but different texts
    are separate documents. Null ids sort last, so ``component_id`` is null only if every id in the
    component is null. Other input columns are ignored.
    """
    members = _build_set_members(docs, similarity)
    with eager_shuffle_cleanup(docs.sparkSession):
        sets = _find_candidate_sets(docs, members, similarity)
        components = _find_connected_components(
            sets, _build_inverted_index(sets, similarity, boundary), similarity
        )

    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    clustered = _with_component(members, components)
    by_component = clustered.filter(F.col("set_id") != NO_SET).groupBy("component")
    joined = lookup(
        clustered, by_component.agg(F.min(sort_key).alias("first")), "component", "left"
    )
    first_key = F.coalesce("first", sort_key)
    return joined.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching set pairs (``a``, ``b``, ``jaccard``) and each row's ``set_id``.

    Exact duplicates share a set and yield no pair, but a cluster of near duplicates can yield
    quadratically many. Use ``find_jaccard_components`` to avoid this if only the clusters are
    needed. Both functions handle edge cases the same way.
    """
    members = _build_set_members(docs, similarity)
    with eager_shuffle_cleanup(docs.sparkSession):
        sets = _find_candidate_sets(docs, members, similarity)
        entries = _build_inverted_index(sets, similarity, boundary).withColumn(
            "component", F.col("set_id")
        )
        return (
            _confirmed_links(_find_cross_component_pairs(entries), sets, similarity),
            members,
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the first document in each component from ``find_jaccard_components``."""
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "copy")
    canonical_docs = find_jaccard_components(docs, similarity).filter("is_first")
    canonical_keys = canonical_docs.select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    keyed = docs.withColumn(key_col, F.struct("doc_id", _text_hash()))
    # Spark also applies the row limit map-side, which avoids shuffling many duplicate rows.
    window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(keyed.drop("text")["*"]))
    )
    deduplicated = keyed.withColumn(row_num_col, F.row_number().over(window)).filter(
        F.col(row_num_col) == 1
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_num_col
    )


def find_optimal_boundary(sets: DataFrame, similarity: SimilarityConfig) -> float:
    """Return the size boundary that minimizes the cost of subset enumeration plus index scans."""
    prefix_length = _prefix_length(similarity).cast("double")
    enumeration_cost = ENTRY_COST * prefix_length * (prefix_length + 1) / 2
    scan_cost = ENTRY_COST * prefix_length + F.col("scan_cost")
    size_class = F.floor(4 * F.log2("size")).alias("size_class")
    class_costs = (
        sets.groupBy(size_class)
        .agg(F.max("size"), F.sum(enumeration_cost - scan_cost))
        .collect()
    )
    class_costs.sort()
    boundaries = [0, *(max_size + 1 for _, max_size, _ in class_costs)]
    extra_costs = accumulate((cost_delta for *_, cost_delta in class_costs), initial=0)
    return min(zip(extra_costs, boundaries, strict=True))[1]


def _text_hash() -> Column:
    return F.xxhash64(sanitized_text()).alias("text_hash")


def _build_set_members(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with_sets = with_set_ids(docs.select("doc_id", "text"), similarity.shingle_words)
    members = with_sets.select("doc_id", _text_hash(), "set_id", "n_shingles")
    return materialize_by_slice(members, "members")


def _prefix_length(similarity: SimilarityConfig) -> Column:
    """Return how many of a set's rarest shared shingles guarantee an overlap with every match."""
    return (F.size("shingles") - similarity.least_overlap(F.col("size")) + 1).cast(
        "int"
    )


def _find_candidate_sets(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``size`` and shared ``shingles`` (rarest first) of sets that could have a match.

    ``scan_cost`` is the total length of the posting lists for a set's prefix.
    """
    is_candidate = _prefix_length(similarity) > 0
    n_postings = members.agg(F.sum("n_shingles")).first()[0] or 0
    postings = shared_shingles(docs, similarity.shingle_words, n_postings)
    # Group size is bounded by text length, and map-side aggregation would not reduce the shuffle.
    shared = postings.repartition("set_id").groupBy("set_id")
    shared = shared.agg(F.array_distinct(F.collect_list("shingle")).alias("shingles"))
    sizes = members.groupBy("set_id").agg(F.max("n_shingles").alias("size"))
    prefiltered = materialize_by_slice(
        shared.join(sizes, "set_id").filter(is_candidate), "shared-shingles"
    )

    exploded = prefiltered.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_counts = (
        exploded.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    by_set = (
        lookup(exploded, shingle_counts, "shingle")
        .repartition("set_id")
        .groupBy("set_id", "size")
    )
    ranked = by_set.agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked")
    )
    candidates = ranked.withColumn("shingles", F.col("ranked.shingle")).filter(
        is_candidate
    )
    list_lengths = F.slice("ranked.n", 1, _prefix_length(similarity))
    scan_cost = F.aggregate(list_lengths, F.lit(0.0), lambda acc, n: acc + n).alias(
        "scan_cost"
    )
    return materialize(
        candidates.select("set_id", "size", "shingles", scan_cost), "linkable-sets"
    )


def _build_inverted_index(
    sets: DataFrame, similarity: SimilarityConfig, boundary: float | None
) -> DataFrame:
    """Build index entries such that any two matching sets share at least one posting ``list``.

    ``reach`` is the maximum size of a matching set, assuming the two share no shingle rarer than
    those in the list's key. ``shared`` is the fraction of the set's shingles found in other sets.
    """
    if boundary is None:
        boundary = find_optimal_boundary(sets, similarity)
    size = F.col("size")
    shingles = F.col("shingles")
    prefix_length = _prefix_length(similarity)

    def take_prefix(length: Column, condition: Column) -> Column:
        return F.slice(shingles, 1, F.when(condition, length).otherwise(0))

    def build_entry(list_key: Column, n_skipped: Column) -> Column:
        max_match_size = similarity.largest_partner(size, F.size(shingles) - n_skipped)
        return F.struct(list_key.alias("list"), max_match_size.alias("reach"))

    def build_subset_entries(second: Column, index: Column) -> Column:
        preceding = F.slice(shingles, 1, index)
        return F.transform(
            preceding, lambda first: build_entry(F.xxhash64(first, second), index - 1)
        )

    # Single-shingle lists also include small sets that could match a large set, and sets so small
    # that one shared shingle may be enough to match.
    is_tiny = size <= math.floor(1 / similarity.ratio)
    needs_single_entries = (size + 1 >= boundary * float(similarity.ratio)) | is_tiny
    subset_entries = F.transform(
        take_prefix(prefix_length + 1, size < boundary), build_subset_entries
    )
    single_entries = F.transform(
        take_prefix(prefix_length, needs_single_entries), build_entry
    )
    shared_fraction = (F.size(shingles) / size).alias("shared")
    return sets.select(
        "set_id",
        "size",
        shared_fraction,
        F.inline(F.concat(F.flatten(subset_entries), single_entries)),
    )


def _find_connected_components(
    sets: DataFrame, entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the similarity graph's connected components without enumerating every matching pair.

    The first pass compares each entry with its posting list's pivot, the set with the highest
    ``shared`` fraction, which connects most of a near-duplicate cluster. The second pass compares
    the remaining pairs in each list, skipping those already in the same component.
    """
    pivot_key = F.struct("shared", "set_id", "size", "reach")
    pivots = entries.groupBy("list").agg(F.max(pivot_key).alias("other"))
    pivot_pairs = lookup(entries, pivots, "list").filter(
        F.col("set_id") != F.col("other.set_id")
    )
    components = connected_components(
        _confirmed_links(pivot_pairs, sets, similarity).drop("jaccard")
    )
    remaining_pairs = _find_cross_component_pairs(
        _with_component(entries.drop("shared"), components)
    )
    new_edges = _confirmed_links(remaining_pairs, sets, similarity).drop("jaccard")
    if new_edges.isEmpty():
        return components
    return connected_components(components.union(new_edges))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(
        rows, components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _find_cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with every ``other`` entry in its posting list from a different component.

    Only entries outside a list's largest component need to probe it. Each list is split into tiles
    of bounded size to distribute the scan across tasks.
    """
    entries = materialize(entries, "list-entries")
    component_stats = entries.groupBy("list", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.ceil(F.sum("n") / ENTRIES_PER_TILE).alias("n_tiles"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n_components"),
    )
    candidates = lookup(entries, list_stats.filter(F.col("n_components") > 1), "list")
    candidates = materialize(
        candidates.filter(F.col("reach") >= F.col("least_size")), "open-entries"
    )
    tiled = candidates.withColumn("tile", F.pmod("set_id", "n_tiles"))
    probes = candidates.filter(F.col("component") != F.col("largest")).select(
        "list",
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile"),
        F.struct("component", "set_id", "size", "reach").alias("other"),
    )
    component = F.col("component")
    is_canonical_order = (component == F.col("largest")) | (
        component < F.col("other.component")
    )
    return tiled.join(probes, ["list", "tile"]).filter(is_canonical_order)


def _confirmed_links(
    met: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs in ``met`` whose exact Jaccard similarity meets the threshold."""
    size_filter = (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )
    id_cols = ["set_id", "other.set_id"]
    pairs = met.filter(size_filter).select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    )
    pairs = pairs.distinct()
    for side in ("a", "b"):
        set_struct = F.struct("size", "shingles").alias(f"set_{side}")
        pairs = lookup(
            pairs, sets.select(F.col("set_id").alias(side), set_struct), side
        )
    overlap = F.size(F.array_intersect("set_a.shingles", "set_b.shingles"))
    size_a = F.col("set_a.size")
    size_b = F.col("set_b.size")
    matches = pairs.filter(size_b <= similarity.largest_partner(size_a, overlap))
    jaccard = (overlap / (size_a + size_b - overlap)).alias("jaccard")
    return materialize(matches.select("a", "b", jaccard), "links")
