"""End-to-end tests of the reports and pipeline against reference SQL, labels and edge cases."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from swipewatch import session
from swipewatch.llm import batches, queries, queries_sql
from swipewatch.llm.corpus import DOCUMENT_COLUMNS, read_table
from swipewatch.session import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_document_rows,
    run_documents_sql,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, settings

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.TEXT_COUNTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
}
OTHER_REPORTS = [
    queries.language_model_scores,
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.personal_data,
    queries.predicted_languages,
    queries.deduplicated_lines,
]


def mean(df, expression):
    return df.agg(F.avg(F.expr(expression).cast("double"))).first()[0]


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_sql(spark, small_dir, tmp_path, report):
    sample_rows = (
        read_table(spark, small_dir, "documents").select(*DOCUMENT_COLUMNS).collect()
    )
    truncated_texts = [text and text[:3000] for text in EDGE_CASE_TEXTS]
    data_dir = write_corpus(
        tmp_path,
        [*sample_rows, *make_document_rows(truncated_texts, None, None, first_id=1000)],
    )
    columns, expected = run_documents_sql(data_dir, SQL_BY_QUERY[report])
    assert_same_rows(report(spark, data_dir).select(columns), expected)


@pytest.mark.parametrize("report", [*SQL_BY_QUERY, *OTHER_REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("report", [queries.source_mix, queries.deduplicated_lines])
def test_report_plan_has_no_python_udfs_or_cross_joins(
    spark, small_dir, capsys, report
):
    report(spark, small_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_context_mixing_outperforms_word_count_baseline_on_held_out_texts(
    spark, medium_dir
):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    # The baseline ignores the cost of spelling out-of-vocabulary words, so only compare texts with few of them.
    comparable_rows = [
        row for row in rows if row.held_out and row.n_known > 0.8 * row.n_tokens
    ]
    assert len(comparable_rows) > 50
    assert sum(row.score - row.base_score for row in comparable_rows) > 0


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    quality_df = queries.quality_verdicts(spark, medium_dir)
    labelled_df = quality_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert mean(labelled_df.where("quality = 1"), "kept") > 0.99
    assert mean(labelled_df.where("quality = 0"), "kept") < 0.1


def test_toxicity_recall_and_false_positive_rate_on_held_out_texts(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert mean(predictions_df.where("toxic = 1"), "predicted") >= 0.6
    assert mean(predictions_df.where("toxic = 0"), "predicted") <= 0.05


def test_language_id_accuracy_on_held_out_texts(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir).where("held_out")
    predictions_df = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert mean(predictions_df, "lang = lang_pred") > 0.99


def test_personal_data_digest(spark, tmp_path):
    # The email address and password are synthetic.
    data_dir = write_corpus(
        tmp_path, make_document_rows(["é 1.2.3.4@example.org password=0000aaaa"])
    )
    core_spans = "email:2:21,ip:2:9"
    digest = hashlib.sha256(core_spans.encode()).hexdigest()
    expected = (0, 1, 1, 0, 0, digest, f"{core_spans},secret:31:39")
    assert queries.personal_data(spark, data_dir).collect() == [expected]


def test_line_dedup_keeps_repeated_passage_only_in_near_duplicate_dropped_later(spark):
    passage = generate_text(0, 60)
    body = generate_text(1, 200)
    quotation = generate_text(2, 200)
    remainder = generate_text(3, 60)
    texts = [
        f"{passage}\n{generate_text(10, 10)}",
        f"{passage}\n{generate_text(11, 10)}",
        f"{body}\n{generate_text(12, 5)}",
        f"{body}\n{generate_text(13, 5)}",
        # Documents 5 and 6 are near-duplicates only until the quotation is removed from document 5.
        f"{quotation}\n{generate_text(14, 300)}",
        f"{quotation}\n{remainder}",
        f"again {quotation}\n{remainder}",
    ]
    cleaned_df = corpus_pipeline.drop_boilerplate(
        spark, create_documents_df(spark, make_document_rows(texts)), "unused"
    )
    expected = dict(enumerate(texts)) | {
        1: generate_text(11, 10),
        5: remainder,
        6: f"again {quotation}",
    }
    assert_same_rows(cleaned_df.select("doc_id", "text"), list(expected.items()))
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, materialize(cleaned_df, "lines"), "unused"
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == expected.keys() - {3}


def test_line_dedup_leaves_only_dedup_decisions_in_checkpoint_dir(spark, tmp_path):
    texts = [f"{generate_text(0, 60)}\n{generate_text(n, 10)}" for n in (10, 11)]
    docs_df = create_documents_df(spark, make_document_rows(texts))
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            cleaned_df = corpus_pipeline.drop_boilerplate(spark, docs_df, "unused")
    remaining_checkpoints = {
        path.name.removeprefix("swipewatch-").rpartition("-")[0]
        for path in tmp_path.iterdir()
    }
    assert remaining_checkpoints == {"recurring-lines", "near-copies", "dropped-lines"}
    assert_same_rows(cleaned_df.select("text"), [(texts[0],), (generate_text(11, 10),)])


def test_line_dedup_runs_no_python_on_executors(spark, monkeypatch, capsys):
    original_store = session._stored

    def explain_and_store(df, path):
        df.explain()
        return original_store(df, path)

    monkeypatch.setattr(session, "_stored", explain_and_store)
    texts = [f"{generate_text(0, 200)}\n{generate_text(n, 5)}" for n in (10, 11)]
    cleaned_df = corpus_pipeline.drop_boilerplate(
        spark, create_documents_df(spark, make_document_rows(texts)), "unused"
    )
    assert_same_rows(
        materialize(cleaned_df, "lines").select("text"), [(text,) for text in texts]
    )
    plans = capsys.readouterr().out
    assert "array_intersect" in plans
    assert not re.findall("EvalPython|InArrow|InPandas", plans)


@pytest.mark.parametrize("stage", ["language_id", "packing"])
def test_stage_limits_batch_size_sent_to_python(
    spark, monkeypatch, small_slices, stage
):
    original_text_slices = batches.text_slices
    max_batch_bytes = 2 * batches.SLICE_BYTES

    def check_size_and_slice(texts):
        if texts.nbytes > max_batch_bytes:
            raise ValueError(f"a batch has {texts.nbytes} bytes")
        return original_text_slices(texts)

    monkeypatch.setattr(batches, "text_slices", check_size_and_slice)
    docs_df = create_documents_df(
        spark, make_document_rows([generate_text(n) for n in range(50)])
    ).coalesce(1)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "unused")
    assert {row.doc_id for row in result_df.collect()} == set(range(50))


def test_language_id_relabels_rows_with_duplicate_or_null_ids(spark):
    german_texts = [generate_text(n, lang="de") for n in range(21)]
    labelled_rows = [
        *make_document_rows([generate_text(n) for n in range(20)]),
        *make_document_rows(german_texts[1:], lang="de"),
    ]
    keys = [(0, "en"), (0, "en"), (0, "de"), (0, None), (None, None), (None, "en")]
    mislabelled_rows = [
        (doc_id, german_texts[0], lang, "web", 1) for doc_id, lang in keys
    ]
    non_alphabetic_rows = [(0, "12 34", "en", "web", 5), (None, None, None, None, None)]
    docs_df = create_documents_df(
        spark, [*labelled_rows, *mislabelled_rows, *non_alphabetic_rows]
    )
    expected = [
        *labelled_rows,
        *[(doc_id, german_texts[0], "de", "web", 1) for doc_id, _ in keys],
    ]
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "unused"), expected
    )


def test_each_stage_transforms_previous_stage_output(spark):
    boilerplate = "and thereon hating the nation"
    texts = [f"{generate_text(n, 100)}\n{boilerplate}" for n in range(100, 130)]
    near_duplicate = texts[5].replace(" ", " another ", 1)
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(
            [*texts, near_duplicate, boilerplate], source="books", first_id=100
        ),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "size", "epoch", "taken"
    )
    results = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"), stage_name)
        results[stage_name] = docs_df.collect()
        assert stage_name == "packing" or tuple(docs_df.columns) == DOCUMENT_COLUMNS
        docs_df = with_conflicting_columns(docs_df, "score", "size", "epoch", "taken")

    ids_by_stage = {
        stage_name: {row.doc_id for row in stage_rows}
        for stage_name, stage_rows in results.items()
    }
    non_alphabetic_ids, french_ids = {0, 1, 2, 4}, {5}
    assert {row[0] for row in rows} - ids_by_stage[
        "language_id"
    ] == non_alphabetic_ids | french_ids
    assert ids_by_stage["language_id"] - ids_by_stage["line_dedup"] == {131}
    assert [row.doc_id for row in results["line_dedup"] if boilerplate in row.text] == [
        100
    ]
    assert ids_by_stage["line_dedup"] - ids_by_stage["near_duplicates"] == {11, 130}

    def count_words(stage_name, source):
        return sum(
            len(words(row.text)) for row in results[stage_name] if row.source == source
        )

    assert count_words("source_mix", "books") == 3 * count_words(
        "near_duplicates", "books"
    )
    assert count_words("source_mix", "web") < count_words("near_duplicates", "web")
    assert all(
        len(row.text) == row.n_chars
        for row in results["source_mix"]
        if row.source == "books"
    )
    packed_doc_ids = [(row.doc_id,) for row in results["packing"] if row.start == 0]
    assert_same_rows(packed_doc_ids, [(row.doc_id,) for row in results["source_mix"]])
