"""Column expressions for splitting, parsing and normalising feed text."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from swipewatch.functions.clock import format_timestamp
from swipewatch.schemas import MONEY, TIME

# Accepted formats: yyyy-MM-dd with optional HH:mm:ss; amounts with a '.' or ',' decimal separator.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
AMOUNT_PATTERN = r"\A-?\d+([.,]\d+)?\z"


def parse_time(text: Column) -> Column:
    """Parse a date or timestamp in the feed format, returning null if it is invalid."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast(TIME))


def parse_amount(text: Column) -> Column:
    """Parse an amount to two decimal places (HALF_UP), returning null if malformed or too large."""
    return F.when(
        text.rlike(AMOUNT_PATTERN), F.translate(text, ",", ".").try_cast(MONEY)
    )


def format_feed_value(value: Column, data_type: DataType) -> Column:
    """Format a value of the given type as a string in the feed format."""
    return format_timestamp(value) if data_type == TIME else value.cast("string")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields. Double-quoted fields may contain separators and doubled quotes."""
    sep_re = re.escape(separator)
    quoted_re = r'"(?:[^"]++|"")*+"'

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.rlike(rf"\A{quoted_re}\z"), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(separator))
    fields = F.regexp_extract_all(
        terminated, F.lit(f"({quoted_re}|[^{sep_re}]*+){sep_re}")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, sep_re)
    )


def full_name(*parts: str) -> Column:
    """Concatenate name columns with spaces. A null part becomes empty but keeps its separator."""
    return F.concat_ws(" ", *[F.coalesce(part, F.lit("")) for part in parts])


def normalise_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, lowercase it and trim surrounding spaces."""

    @F.pandas_udf("string")
    def normalise_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.lower(normalise_nfc(name)))
