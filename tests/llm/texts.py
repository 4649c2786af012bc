"""Synthetic test documents and reference implementations of the shared tokenization rules."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly ble".split(),
    "de": "sch ein ich ung ver ge keit ach zu ie be lich au tz ü ä".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по ли ка ый ть".split(),
}
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(LOWER_ASCII))


def generate_text(seed, n_words=60, lang="en"):
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def make_document_rows(texts, lang="en", source="web", first_id=0):
    return [
        (first_id + n, text, lang, source, len(text or ""))
        for n, text in enumerate(texts)
    ]


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs_df, *column_names):
    """Add columns whose names collide with an operator's output and temporary columns."""
    conflicting_names = ["result", "RESULT_", "row_key", "a.b", *column_names]
    return docs_df.select(
        "*", *[F.lit("mine").alias(name) for name in conflicting_names]
    )


def write_corpus(data_dir, document_rows, label_rows=()):
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows, schema_ddl in (
        ("documents", document_rows, DOCUMENTS_SCHEMA),
        ("labels", label_rows, LABELS_SCHEMA),
    ):
        table = create_arrow_table(rows, StructType.fromDDL(schema_ddl))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_documents_sql(data_dir, query):
    """Run a DuckDB query on the documents table and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.sql(query)
        return result.columns, result.fetchall()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "12 34 !?",
    "ÉCOLE École\N{NO-BREAK SPACE}école \x00 \x1c 😀 e\N{COMBINING ACUTE ACCENT}\r\nend\n",
    "天地玄黄宇宙洪荒" * 40,
    "x" * 50_000,
    "again " * 5_000,
    generate_text(1, 30_000),
    generate_text(2),
    generate_text(2),
]

EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    (None, generate_text(3), None, None, None),
    (None, None, None, None, None),
    *[(50, generate_text(4), "en", "web", 1)] * 2,
    (50, generate_text(5, lang="de"), "de", None, 1),
]
