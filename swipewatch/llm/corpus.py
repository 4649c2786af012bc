"""Corpus table loading and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace only.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def held_out(folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, by CRC32 of ``doc_id``. Null ids are in every fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(assigned_fold == fold, F.lit(True))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    name = unique_column_name(df, "result")
    return flatten_struct(df.withColumn(name, struct_col), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten the struct column ``name`` into its fields, replacing columns with the same names."""
    fields = df.schema[name].dataType.names
    return df.drop(*fields).select("*", f"{name}.*").drop(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to suit the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
