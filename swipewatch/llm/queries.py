"""Report queries that each apply one operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import fertility, mixing, packing, pii, repetition
from swipewatch.llm.batches import annotate
from swipewatch.llm.context_mixing import ContextMixingModel
from swipewatch.llm.corpus import held_out, read_table
from swipewatch.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from swipewatch.llm.language_id import LanguageIdentifier
from swipewatch.llm.line_templates import drop_recurring_lines
from swipewatch.llm.toxicity import ToxicityModel
from swipewatch.llm.unigram import UnigramModel
from swipewatch.session import materialize


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-mixing and unigram models (10% holdout)."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", held_out(folds=10, fold=0)
    )
    train_df = docs.filter(~F.col("held_out"))
    unigram_model = UnigramModel.fit(train_df)
    mixing_model = ContextMixingModel.fit(train_df)
    return unigram_model.score(
        docs, partial(mixing_model.score, keep_text=False)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the length, repetition and tokenizer fertility filters."""
    docs = _read_documents(spark, data_dir, "lang")
    metrics_df = annotate(
        docs,
        repetition.build_text_count_annotator(),
        fertility.build_fertility_annotator(spark),
    ).drop("text")
    flagged_df = metrics_df.withColumn(
        "base_failed", repetition.is_short_or_repetitive()
    )
    flagged_df = materialize(flagged_df, "fertility")
    checked_df = fertility.with_band_violations(
        flagged_df, fertility.fit_bands(flagged_df.filter("not base_failed"))
    )
    return checked_df.select(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & (F.size("faults") == 0)).alias("kept"),
        *(
            "script",
            "chars_per_token",
            "fallback_share",
            "token_entropy",
            "token_evenness",
        ),
        F.array_join("faults", ",").alias("faults"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with four-word shingle Jaccard similarity >= 0.85."""
    components_df = find_jaccard_components(
        _read_documents(spark, data_dir), SimilarityConfig(4, threshold=0.85)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each text and report the dropped line numbers."""
    cleaned_df = drop_recurring_lines(_read_documents(spark, data_dir))
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned_df.select("doc_id", "text", "n_lines", n_dropped, "dropped_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on ``labels`` (20% holdout)."""
    is_held_out = held_out(folds=5, fold=0)
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on ``lang`` labels (25% holdout)."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", held_out(folds=4, fold=2)
    )
    model = LanguageIdentifier.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and report the position of each piece."""
    return compute_piece_checksums(
        packing.pack_documents(_read_documents(spark, data_dir))
    )


def compute_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return packed pieces with a CRC32 checksum in place of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *position_columns,
        *extra_columns,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a SHA-256 digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    sizes_df = mixing.with_sizes(_read_documents(spark, data_dir, "source")).drop(
        "text"
    )
    plan_df = mixing.plan_mix(
        materialize(sizes_df, "sizes"), mixing.round_robin_weights()
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")
