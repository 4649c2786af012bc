"""Test replication of the bank's tables from files and a database, using synthetic rows."""

import json
import os
import uuid
from contextlib import closing

import pytest

from swipewatch import cli
from swipewatch.schemas import BANK_TABLES, TEXT, TIME
from tests.support import assert_same_rows, at

SQL_TYPES = {TEXT: "VARCHAR(40)", TIME: "TIMESTAMP"}
KEYS = [
    None,
    None,
    "",
    " ",
    "007",
    "7",
    "7 ",
    "7\t",
    " 7",
    "o'clock",
    "Ёж",
    *["same"] * 9,
]
TIMES = [
    None,
    at("2024-03-10 02:30:00.25"),
    at("2023-11-05 01:30"),
    at("2999-12-31 23:59:59"),
]
CARD_ROWS = [(key, str(n), TIMES[n % len(TIMES)], None) for n, key in enumerate(KEYS)]


@pytest.fixture
def url(spark):
    """Yield the JDBC URL of a private database embedded in Spark's JVM, under a DST time zone."""
    jvm = spark.sparkContext._jvm
    jvm.System.setProperty("derby.stream.error.file", os.devnull)
    timezone_cls = jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    jdbc_url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    with closing(
        jvm.java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    ) as connection:
        for name, schema in BANK_TABLES.items():
            columns = ", ".join(
                f"{field.name} {SQL_TYPES[field.dataType]}" for field in schema
            )
            connection.createStatement().execute(f"CREATE TABLE {name} ({columns})")
        insert = connection.prepareStatement(
            "INSERT INTO bank_cards VALUES (?, ?, ?, ?)"
        )
        for row in CARD_ROWS:
            for position, value in enumerate(row, start=1):
                insert.setString(position, None if value is None else str(value))
            insert.execute()
    yield jdbc_url
    timezone_cls.setDefault(original_timezone)


def test_extract_command_reads_a_config_file(
    spark, warehouse, url, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    config_path = tmp_path / "bank.json"
    config_path.write_text(
        json.dumps({"url": url, "tables": {"bank_cards": "app.bank_cards"}})
    )
    cli.main(["extract", str(config_path), "--warehouse", warehouse.root])
    assert_same_rows(warehouse.read("bank_cards"), CARD_ROWS)
