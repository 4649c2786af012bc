"""Remove boilerplate lines whose template recurs across documents. Uses only DataFrame functions.

Lines are parsed as in the Drain log parser (He et al., 2017): obviously variable tokens are masked,
and a fixed-depth tree assigns lines to leaves by token count and leading tokens. Within a leaf, a
line's most frequent fields form its template and the rest become wildcards. Replacing Drain's
sequential updates with aggregation lets a leaf be distributed across many tasks, and makes the
templates independent of line order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.corpus import unique_column_name, flatten_struct, sanitized_text
from swipewatch.operators.joins import lookup
from swipewatch.session import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
)

# Matches email addresses, URLs and tokens that contain a digit.
VARIABLE_TOKEN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S++"
MASK = "<*>"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template extraction and recurrence detection."""

    depth: int = 2
    """The number of leading tokens that determine a line's leaf."""
    similarity: float = 0.6
    """The fraction of a line's fields that stay fixed in its template."""
    min_fixed_tokens: int = 4
    """The minimum fixed tokens in a generalized template. Shorter lines can match by chance."""
    min_documents: int = 3
    short_excess: float = 10.0
    """The minimum observed-to-expected frequency ratio for templates below ``min_fixed_tokens``."""
    passage_tokens: int | None = 50
    """A line with more fixed tokens than this needs only two documents to count as recurring."""


def drop_recurring_lines(
    docs: DataFrame,
    templates: TemplateConfig = TemplateConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines with recurring templates from ``text`` and list them in ``dropped_lines``.

    Lines are split on line feeds and numbered from 0; ``n_lines`` is the count before removal.
    With ``keep_first``, a template's lines are kept in the document with the lowest id, so no
    content is lost from the corpus entirely. Null ids sort last, and ties are broken by text hash.

    Identical texts count as one document and get identical results, leaving exact duplicates to
    document-level deduplication. Repeats within a document do not make a template recurring. Blank
    lines are always kept, and texts with no dropped lines, including null or empty ones, are
    returned unchanged.
    """
    return drop_lines(docs, find_recurring_lines(docs, templates, keep_first))


def find_recurring_lines(
    docs: DataFrame,
    templates: TemplateConfig = TemplateConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``line`` for each line ``drop_recurring_lines`` removes.

    ``first`` identifies the first document with the line's template. ``is_passage`` flags lines
    that appear in fewer than ``min_documents`` documents and qualify only because of their length.
    """

    def build_recurring_lines() -> DataFrame:
        lines = materialize(parse_lines(docs, templates.depth), "lines")
        templated_lines = _with_templates(lines, templates)
        recurring = lookup(
            templated_lines,
            _find_recurring_templates(lines, templated_lines, templates),
            "template",
        )
        if keep_first:
            recurring = recurring.filter(F.col("text_hash") != F.col("first.text_hash"))
        return recurring.select("doc_id", "text_hash", "line", "first", "is_passage")

    return materialize_with_cleanup(
        docs.sparkSession, build_recurring_lines, "recurring-lines"
    )


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop any subset of the ``find_recurring_lines`` output, as ``drop_recurring_lines`` would."""
    key_col = unique_column_name(docs, "row_key")
    dropped_col = unique_column_name(docs, "dropped")
    with eager_shuffle_cleanup(docs.sparkSession):
        by_doc = lines.groupBy(F.struct("doc_id", "text_hash").alias(key_col))
        lines_to_drop = materialize(
            by_doc.agg(F.collect_set("line").alias(dropped_col)), "dropped-lines"
        )

    joined = lookup(
        docs.withColumn(key_col, document_key()), lines_to_drop, key_col, "left"
    )
    with_lines = joined.withColumn(key_col, F.split(sanitized_text(), "\n"))
    all_lines = F.col(key_col)
    dropped_indices = F.col(dropped_col)
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
    )
    cleaned_text = F.array_join(
        F.transform(remaining_indices, lambda index: all_lines[index]), "\n"
    )
    result = F.struct(
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.sort_array(dropped_indices), F.array()).alias("dropped_lines"),
    )
    cleaned = with_lines.withColumns(
        {"text": F.coalesce(cleaned_text, "text"), dropped_col: result}
    )
    return flatten_struct(cleaned.drop(key_col), dropped_col)


def parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one narrow row per non-blank line, with hashes in place of its text.

    ``shape`` hashes the masked line, ``leaf`` its path through the tree and ``fields`` each of its
    tokens. Masking is skipped if it would leave fewer than two unmasked tokens.
    """
    text = F.col("text")
    tokens = F.col("tokens")
    n_tokens = F.size("tokens")

    def tokenize(line: Column) -> Column:
        return F.array_remove(F.split(line, " "), "")

    normalized = F.regexp_replace(text, r"[\t-\r]", " ")
    masked = tokenize(F.regexp_replace(normalized, VARIABLE_TOKEN, MASK))
    parsed = (
        F.when(~text.rlike(r"[\t\x0B\f\r@/0123456789]"), tokenize(text))
        .when(F.size(F.array_remove(masked, MASK)) >= 2, masked)
        .otherwise(tokenize(normalized))
    )
    n_fixed = F.when(
        F.array_contains(tokens, MASK), F.size(F.array_remove(tokens, MASK))
    )

    hashed = docs.select(
        "doc_id", _text_hash(), F.split(sanitized_text(), "\n").alias("lines")
    )
    lines = hashed.select(
        "doc_id", "text_hash", F.posexplode_outer("lines").alias("line", "text")
    )
    return (
        lines.filter(text.rlike(r"\S"))
        .withColumn("tokens", parsed)
        .select(
            "doc_id",
            "text_hash",
            "line",
            F.xxhash64(tokens).alias("shape"),
            F.xxhash64(n_tokens, F.slice(tokens, 1, depth)).alias("leaf"),
            n_tokens.alias("n_tokens"),
            n_fixed.otherwise(n_tokens).alias("n_fixed"),
            F.transform(tokens, lambda token: F.hash(token)).alias("fields"),
        )
    )


def document_key() -> Column:
    """Return the (``doc_id``, ``text_hash``) join key for ``find_recurring_lines`` output."""
    return F.struct("doc_id", _text_hash())


def _text_hash() -> Column:
    return F.xxhash64(sanitized_text()).alias("text_hash")


def _with_templates(lines: DataFrame, templates: TemplateConfig) -> DataFrame:
    """Add each line's ``template``: the hash of its fixed fields, falling back to its ``shape``."""
    leaves = lines.groupBy("leaf").agg(
        (F.min("shape") != F.max("shape")).alias("is_crowded")
    )
    shapes = lookup(
        lines.select("shape", "leaf", "fields"), leaves.filter("is_crowded"), "leaf"
    )
    # Materialize to release the shuffle files for all lines before their cells are shuffled.
    exploded = materialize(shapes.distinct(), "crowded-shapes").select(
        "shape",
        "leaf",
        F.ceil(F.size("fields") * templates.similarity).cast("int").alias("n_needed"),
        F.posexplode("fields").alias("place", "field"),
    )
    cells = exploded.select(
        "shape", "n_needed", F.xxhash64("leaf", "place", "field").alias("cell")
    )
    support = cells.groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    # Group size is bounded by line length.
    cells_by_support = F.sort_array(
        F.collect_list(F.struct("n", "cell")), asc=False
    ).alias("cells")
    shared_cells = (
        lookup(cells, support, "cell")
        .groupBy("shape", "n_needed")
        .agg(cells_by_support)
    )

    n_needed = F.greatest("n_needed", F.lit(templates.min_fixed_tokens))
    min_support = F.get("cells", n_needed - 1)["n"]
    fixed_cells = F.filter("cells", lambda cell: cell["n"] >= min_support)["cell"]
    generalized = shared_cells.filter(min_support.isNotNull())
    generalized = generalized.select(
        "shape", F.xxhash64(F.sort_array(fixed_cells)).alias("template")
    )
    joined = lookup(lines, materialize(generalized, "templates"), "shape", "left")
    return joined.withColumn("template", F.coalesce("template", "shape"))


def _find_recurring_templates(
    lines: DataFrame, templated_lines: DataFrame, templates: TemplateConfig
) -> DataFrame:
    """Return each recurring ``template`` and the ``first`` document that contains it."""
    per_text = templated_lines.groupBy("template", "n_tokens", "text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_fixed").alias("n_fixed")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    template_counts = per_text.groupBy("template", "n_tokens").agg(
        F.count("*").alias("n"),
        F.min("n_fixed").alias("n_fixed"),
        F.min(sort_key).alias("first"),
    )
    template_counts = materialize(template_counts, "template-counts")
    is_short = F.col("n_fixed") < templates.min_fixed_tokens
    min_count = F.when(
        ~is_short & (F.col("n_fixed") > F.lit(templates.passage_tokens)), 2
    )
    frequent = template_counts.filter(
        F.col("n") >= min_count.otherwise(templates.min_documents)
    )

    short_templates = frequent.filter(is_short)
    shapes = lookup(
        templated_lines.select("template", "shape"),
        short_templates.select("template"),
        "template",
    )
    probabilities = _compute_template_probabilities(
        lines, materialize(shapes.distinct(), "short-shapes")
    )
    counts_by_length = template_counts.groupBy("n_tokens").agg(
        F.sum("n").alias("n_lines")
    )
    scored = lookup(
        short_templates.join(probabilities, "template"), counts_by_length, "n_tokens"
    )
    is_overrepresented = F.col("n") >= templates.short_excess * F.col(
        "n_lines"
    ) * F.col("chance")
    recurring = frequent.filter(~is_short).union(
        scored.filter(is_overrepresented).select(frequent.columns)
    )
    first_doc = F.col("first").dropFields("is_unnamed").alias("first")
    is_passage = (F.col("n") < templates.min_documents).alias("is_passage")
    return materialize(recurring.select("template", first_doc, is_passage), "recurring")


def _compute_template_probabilities(
    lines: DataFrame, template_shapes: DataFrame
) -> DataFrame:
    """Estimate the probability (``chance``) that random words form a shape of each ``template``.

    Word probabilities are leave-one-out unigram frequencies over the distinct lines, so neither
    repeated lines nor the number of documents inflate the estimate.
    """
    words = (
        lines.select("shape", "fields")
        .distinct()
        .select(F.explode("fields").alias("field"))
    )
    word_counts = materialize(
        words.groupBy("field").agg(F.count("*").alias("n")), "line-words"
    )
    n_words = word_counts.agg(F.sum("n")).first()[0] or 1
    shape_fields = lookup(
        lines.select("shape", "fields"), template_shapes, "shape"
    ).distinct()
    exploded = shape_fields.select(
        "template", "shape", F.explode("fields").alias("field")
    )
    probability = F.product((F.col("n") - 1) / n_words).alias("chance")
    per_shape = (
        lookup(exploded, word_counts, "field")
        .groupBy("template", "shape")
        .agg(probability)
    )
    return per_shape.groupBy("template").agg(F.sum("chance").alias("chance"))
