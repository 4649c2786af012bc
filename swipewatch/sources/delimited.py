"""Rows from separated text files, split with built-in expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.text import split_fields

BLOCK_CHARACTERS = 1 << 18

# A byte order mark, empty lines and the first line that is not empty.
_HEADER_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+[^\n]*+"


def read_delimited(
    files: DataFrame, columns: Sequence[str], separator: str = ";"
) -> DataFrame:
    """One row per data line of each file's ``content``, with its fields as text, by position.

    The first non-empty line is a header. Empty and missing fields are null, and ``extra_fields``
    marks lines that have too many. The files' other columns are kept. Bytes that are no UTF-8
    become U+FFFD.
    """
    origin = files.drop("content").columns
    # Files are dealt out in blocks of whole lines, so that no task parses a large one alone.
    blocks = files.select(
        *origin, F.explode_outer(_split_into_blocks(F.col("content"))).alias("block")
    )
    line = F.explode_outer(F.split("block", r"\r?\n")).alias("line")
    lines = blocks.hint("rebalance").select(*origin, line).filter(F.col("line") != "")

    def field(position: int, name: str) -> Column:
        text = F.get("fields", position)
        return F.when(text != "", text).alias(name)

    return lines.withColumn("fields", split_fields(F.col("line"), separator)).select(
        *origin,
        *[field(position, name) for position, name in enumerate(columns)],
        (F.size("fields") > len(columns)).alias("extra_fields"),
    )


def _split_into_blocks(content: Column) -> Column:
    data = F.regexp_replace(
        F.make_valid_utf8(content.cast("string")), _HEADER_PATTERN, ""
    )
    return F.regexp_extract_all(
        data, F.lit(rf"(?s).{{1,{BLOCK_CHARACTERS}}}+[^\n]*+\n?"), 0
    )
