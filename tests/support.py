"""Helpers for building small test inputs and comparing results."""

import io
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.sources.tables import SCHEMAS

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def create_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, given a StructType or a DDL schema string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write lists of tuples as Parquet tables in data_dir. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query on the tables in data_dir and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def to_multiset(rows):
    """Convert rows to an unordered multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert actual == expected, f"unexpected {unexpected[:5]}, missing {missing[:5]}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def build_workbook_from_xml(sheet_data, shared_strings=None):
    """Build an xlsx file whose first sheet is sheet2.xml, plus a second sheet readers must ignore."""
    ignored_sheet_data = (
        '<row r="2"><c r="A2" t="inlineStr"><is><t>notes</t></is></c></row>'
    )
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="data" sheetId="2" r:id="rId7"/>'
        '<sheet name="notes" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="rId1" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" '
        'Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId7" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" '
        'Target="/xl/worksheets/sheet2.xml"/></Relationships>',
    }
    for sheet_number, rows in enumerate([ignored_sheet_data, sheet_data], start=1):
        members[f"xl/worksheets/sheet{sheet_number}.xml"] = (
            f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows}</sheetData></worksheet>'
        )
    if shared_strings is not None:
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings}</sst>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            # Use ZipInfo for deterministic bytes; a plain filename would get the current timestamp.
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(rows):
    """Build an xlsx file with a header and the given rows as inline strings."""

    def build_cell_xml(column, row_number, value):
        text = f'<is><t xml:space="preserve">{escape(str(value))}</t></is>'
        return (
            ""
            if value is None
            else f'<c r="{column}{row_number}" t="inlineStr">{text}</c>'
        )

    def build_row_xml(row_number, row):
        cells = [
            build_cell_xml(chr(ord("A") + index), row_number, value)
            for index, value in enumerate(row)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return build_workbook_from_xml(
        "".join(
            build_row_xml(*numbered_row)
            for numbered_row in enumerate([["header"], *rows], 1)
        )
    )


def text_file(rows):
    """Build a semicolon-delimited file with a header and the given rows."""
    lines = [
        ";".join("" if value is None else str(value) for value in row) for row in rows
    ]
    return "\n".join(["header", *lines]).encode()
