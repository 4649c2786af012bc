"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the ``documents`` columns. See the individual operators for edge-case handling.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import jaccard_join, line_templates, mixing, packing
from swipewatch.llm.batches import materialize_by_slice
from swipewatch.llm.corpus import DOCUMENT_COLUMNS, WORD, read_table
from swipewatch.llm.language_id import LanguageIdentifier
from swipewatch.llm.queries import compute_piece_checksums
from swipewatch.llm.shingles import with_shingles
from swipewatch.operators.joins import lookup
from swipewatch.session import (
    build_session,
    free_unused_shuffles,
    materialize,
    materialize_with_cleanup,
)

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_SIMILARITY = jaccard_join.SimilarityConfig()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no likely language; set ``lang`` to the prediction.

    The model is trained on the existing ``lang`` labels. If no document is labelled, no prediction
    is possible and every document containing a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    keyed_docs = docs.select(
        *DOCUMENT_COLUMNS, line_templates.document_key().alias("key")
    )
    input_lang = F.col("lang").cast("string")
    is_known = F.col("score") >= MIN_LANGUAGE_SCORE
    # Predict eagerly, not when the caller writes the result, so Python workers get small batches.
    # Only predictions that drop or relabel a document need to be materialized.
    changed = identifier.identify(keyed_docs).filter(
        ~(is_known & input_lang.eqNullSafe(F.col("lang_pred")))
    )
    predictions = changed.select(
        "key", "lang_pred", is_known.alias("is_known")
    ).distinct()
    with_predictions = lookup(
        keyed_docs, materialize_by_slice(predictions, "languages"), "key", "left"
    )
    identified_docs = with_predictions.filter(F.coalesce("is_known", F.lit(True)))
    return identified_docs.withColumn(
        "lang", F.coalesce("lang_pred", input_lang)
    ).select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that contained nothing else.

    A near-duplicate keeps the passages it shares with its original, so the next stage can still
    match the pair and drop the entire duplicate. All other repeated passages are removed here.
    """
    lines = line_templates.find_recurring_lines(docs)
    lines = lines.withColumn("own", F.struct("doc_id", "text_hash"))
    near_duplicates = materialize_with_cleanup(
        spark, lambda: _find_near_duplicates(docs, lines), "near-copies"
    )
    exemptions = near_duplicates.withColumn("is_passage", F.lit(True))
    cleaned = line_templates.drop_lines(
        docs, lines.join(exemptions, exemptions.columns, "left_anti")
    )
    is_changed = F.size("dropped_lines") > 0
    return _to_documents(
        cleaned.filter(~is_changed | F.col("text").rlike(WORD)), is_changed
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    # The previous stage may have shuffled all the text; free that space for the shingles.
    free_unused_shuffles(spark)
    return jaccard_join.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), NEAR_DUPLICATE_SIMILARITY
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3, 1, ...; emit one row per document and epoch."""
    mix_plan = mixing.plan_mix(mixing.with_sizes(docs), mixing.round_robin_weights())
    is_truncated = F.col("taken") < (F.col("epoch") + 1) * F.col("size")
    return _to_documents(mixing.apply_mix(mix_plan), is_truncated)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its pieces, with their token ids, into 4,096-token sequences."""
    return compute_piece_checksums(packing.pack_documents(docs), "ids")


def _find_near_duplicates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return documents (``own``) that are near-duplicates of a shared passage's first document.

    Texts are compared as the next stage will receive them, with the duplicate's passages intact.
    The first document may keep or lose passages shared with even earlier documents, so the pair
    must match in both cases.
    """
    candidate_pairs = lines.filter("is_passage").select("own", "first").distinct()
    candidate_keys = candidate_pairs.select(
        F.explode(F.array("own", "first")).alias("key")
    ).distinct()
    keyed_docs = docs.select(
        "doc_id", "text", line_templates.document_key().alias("key")
    )

    def build_shingle_sets(
        candidate_docs: DataFrame, lines_to_drop: DataFrame
    ) -> DataFrame:
        texts = line_templates.drop_lines(candidate_docs, lines_to_drop).select(
            "key", "text"
        )
        shingled = with_shingles(texts, NEAR_DUPLICATE_SIMILARITY.shingle_words).select(
            "key", "shingles"
        )
        return materialize(shingled, "passage-shingles")

    candidate_docs = materialize(
        lookup(keyed_docs, candidate_keys, "key").distinct(), "passage-owners"
    )
    with_passages = build_shingle_sets(candidate_docs, lines.filter("NOT is_passage"))
    without_passages = build_shingle_sets(candidate_docs, lines)
    shingled_pairs = lookup(candidate_pairs, with_passages.toDF("own", "copy"), "own")
    shingled_pairs = lookup(
        shingled_pairs,
        with_passages.union(without_passages).toDF("first", "original"),
        "first",
    )
    all_match = F.every(
        NEAR_DUPLICATE_SIMILARITY.links(F.col("copy"), F.col("original"))
    ).alias("holds")
    return (
        shingled_pairs.groupBy("own", "first")
        .agg(all_match)
        .filter("holds")
        .select("own")
    )


def _to_documents(df: DataFrame, is_changed: Column) -> DataFrame:
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
