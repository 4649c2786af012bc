"""Parse the first worksheet of xlsx workbooks on the executors."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

# Day 0 of spreadsheet date serials.
SERIAL_EPOCH = datetime(1899, 12, 30)

ROWS_PER_BATCH = 10_000

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cells = list[str | None]


def read_workbooks(
    files: DataFrame, columns: Sequence[str], date_columns: Collection[str] = ()
) -> DataFrame:
    """Parse each file's ``content`` into rows, mapping cells to string columns by position.

    Row 1 is a header and blank rows are skipped. Numbers in ``date_columns`` are date serials.
    An unreadable workbook produces a single row with ``readable`` set to false.
    """
    output_columns = ["file_name", "feed_date", *columns, "readable"]
    date_mask = [name in date_columns for name in columns]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, feed_date, content in zip(*batch.columns, strict=True):
                # Corruption may only surface at end of file, so buffer rows as compact Arrow arrays.
                try:
                    chunks, readable = (
                        list(
                            _iter_column_batches(
                                _iter_data_rows(content.as_py(), date_mask)
                            )
                        ),
                        True,
                    )
                except _CORRUPT_FILE_ERRORS:
                    chunks, readable = [
                        [pa.nulls(1, pa.string())] * len(date_mask)
                    ], False
                for arrays in chunks:
                    *metadata_arrays, readable_array = (
                        pa.repeat(value, len(arrays[0]))
                        for value in (file_name, feed_date, readable)
                    )
                    yield pa.record_batch(
                        [*metadata_arrays, *arrays, readable_array], output_columns
                    )

    columns_ddl = ", ".join(f"{name} string" for name in columns)
    schema = f"file_name string, feed_date date, {columns_ddl}, readable boolean"
    # Decoding costs far more per byte than a shuffle, so rebalance the workbooks first.
    rebalanced_files = files.select("file_name", "feed_date", "content").hint(
        "rebalance"
    )
    return rebalanced_files.mapInArrow(decode_batches, schema)


def _iter_column_batches(rows: Iterator[Cells]) -> Iterator[list[pa.Array]]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield [pa.array(column, pa.string()) for column in zip(*chunk, strict=True)]


def _iter_data_rows(content: bytes, date_mask: Sequence[bool]) -> Iterator[Cells]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _find_first_sheet(archive)
        row_number = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells = _parse_row(row, shared_strings, date_mask)
            if row_number > 1 and any(cells):
                yield cells


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the first worksheet's path in the archive and the workbook's shared strings."""
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = [
        value for attribute, value in first_sheet.items() if attribute.endswith("}id")
    ]
    string_items = _iter_elements(
        archive, relationships.get("sharedStrings", "xl/sharedStrings.xml"), "si"
    )
    sheet_info = archive.getinfo(relationships[rel_id])
    return sheet_info.filename, [_extract_text(item) for item in string_items]


def _read_relationships(archive: zipfile.ZipFile, member: str) -> dict[str, str]:
    """Return an archive member's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(member)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[Element]:
    """Yield elements matching ``tag``, clearing each after use. A missing member yields nothing."""
    if member not in archive.namelist():
        return
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_row(
    row: Element, shared_strings: Sequence[str], date_mask: Sequence[bool]
) -> Cells:
    cells: Cells = [None] * len(date_mask)
    position = -1
    for cell in row.iterfind("{*}c"):
        position = _column_index(cell.get("r")) if cell.get("r") else position + 1
        if position < len(cells):
            cells[position] = (
                _parse_cell(cell, shared_strings, date_mask[position]) or None
            )
    return cells


def _column_index(cell_ref: str) -> int:
    """Return a cell reference's zero-based column index, e.g. 0 for ``A7`` and 26 for ``AA7``."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter.upper()) - ord("A") + 1
    return column_number - 1


def _parse_cell(
    cell: Element, shared_strings: Sequence[str], is_date: bool
) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and is_date:
        return _format_date_serial(raw_value)
    return raw_value


def _extract_text(item: Element) -> str:
    """Extract plain text or concatenated rich-text runs, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _format_date_serial(serial: str) -> str:
    """Format a date serial as a timestamp, rounded to the nearest second.

    Out-of-range values are returned unchanged for downstream validation.
    """
    try:
        seconds = (Decimal(serial) * 86_400).to_integral_value(ROUND_HALF_UP)
        return (SERIAL_EPOCH + timedelta(seconds=int(seconds))).isoformat(" ")
    except (ArithmeticError, ValueError):
        return serial
