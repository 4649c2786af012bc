"""Tests for feed file parsing and validation. Corrupt files and invalid values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swipewatch.functions.text import parse_amount, parse_time
from swipewatch.ingest import facts, listing, staging, validation
from swipewatch.plans import inbox
from swipewatch.schemas import BLACKLIST, FEEDS, INBOX, TERMINALS, TRANSACTIONS
from swipewatch.sources import delimited
from swipewatch.sources.inbox import read_drop_folder
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    settings,
    text_file,
    workbook,
    build_workbook_from_xml,
)

DAY = date(2024, 3, 15)
NEXT_DAY = date(2024, 3, 16)
VALID_FIELDS = ["1", "2024-03-10 02:30:00", "12,50", "card", "PAYMENT", "SUCCESS", "T1"]


def create_inbox_df(spark, contents, day=DAY):
    rows = [
        (name, day, at("2024-03-16 00:10"), content)
        for name, content in contents.items()
    ]
    return create_df(spark, rows, INBOX)


def decode_rows(spark, feed, content):
    decoded_df = staging.decode(
        create_inbox_df(spark, {f"{feed.prefix}_1": content}), feed
    )
    return [tuple(row) for row in decoded_df.drop("file_name", "feed_date").collect()]


def make_raw_row(*fields, extra=False):
    return (*fields, *[None] * (7 - len(fields)), extra)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"", []),
        (b"only a header\r\n", []),
        (
            b"\xef\xbb\xbf\n\r\nheader\r\n\r\na;b\r\n\nc",
            [make_raw_row("a", "b"), make_raw_row("c")],
        ),
        (b"h\n a ;;\tb;", [make_raw_row(" a ", None, "\tb")]),
        (b"h\n \n;", [make_raw_row(" "), make_raw_row()]),
        (b"h\na\rb;c\r", [make_raw_row("a\rb", "c\r")]),
        (
            b'h\n"a;b";"say ""hi""";"";x"y',
            [make_raw_row("a;b", 'say "hi"', None, 'x"y')],
        ),
        (b'h\n"a"";""b";c\\', [make_raw_row('a";"b', "c\\")]),
        (b"h\n1;2;3;4;5;6;7;", [make_raw_row(*"1234567", extra=True)]),
        (b'h\n"1";2;3;4;5;6;"7"', [make_raw_row(*"1234567")]),
        (b"h\na\xffb;\xd0\xaf", [make_raw_row("a\ufffdb", "Я")]),
    ],
)
def test_parses_delimited_text(spark, content, expected):
    assert decode_rows(spark, TRANSACTIONS, content) == expected


def test_very_long_quoted_field_is_not_truncated(spark):
    content = b'h\n"' + b'x;""' * 50_000 + b'";end'
    assert decode_rows(spark, TRANSACTIONS, content) == [
        make_raw_row('x;"' * 50_000, "end")
    ]


def test_large_file_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(delimited, "BLOCK_CHARACTERS", 10)
    inbox_df = create_inbox_df(
        spark, {"large": text_file([[n] for n in range(99)]), "small": b"h\nx"}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parsed_df = delimited.read_delimited(inbox_df, ["value"])
        partition_by_value = dict(
            parsed_df.select("value", F.spark_partition_id()).collect()
        )
    assert set(partition_by_value) == {"x", *map(str, range(99))}
    assert len(set(partition_by_value.values())) > 4


def test_parses_workbook_cells(spark):
    shared_strings_xml = (
        "<si><t>head</t></si><si><t/></si>"
        '<si><r><t xml:space="preserve"> Ом</t></r><r><t>ск</t></r><rPh><t>hint</t></rPh></si>'
    )
    sheet_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2"><v>0012</v></c><c r="C2" t="s"><v>2</v></c></row>'
        '<row r="3"/><row r="4"><c r="B4" t="s"><v>1</v></c><c r="AA4"><v>5</v></c></row>'
        '<row><c t="inlineStr"><is><t>a&amp;b</t></is></c><c/>'
        '<c t="str"><f>x</f><v>sum</v></c></row>'
    )
    assert decode_rows(
        spark, TERMINALS, build_workbook_from_xml(sheet_xml, shared_strings_xml)
    ) == [
        ("0012", None, " Омск", None, True),
        ("a&b", None, "sum", None, True),
    ]


def test_converts_excel_date_serials_to_strings(spark):
    serials = ["45361", "45361.1041666667", "45361.999999", "4.5361E4", "0", "1e20"]
    rows = [
        f'<row r="{n}"><c r="A{n}"><v>{serial}</v></c></row>'
        for n, serial in enumerate(serials, 2)
    ]
    assert [
        row[0]
        for row in decode_rows(spark, BLACKLIST, build_workbook_from_xml("".join(rows)))
    ] == [
        "2024-03-10 00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-11 00:00:00",
        "2024-03-10 00:00:00",
        "1899-12-30 00:00:00",
        "1e20",
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        workbook([["T1"]])[:-40],
        build_workbook_from_xml('<row r="2"><c r="A2"><v>1</v></c></row><row r="3">'),
        build_workbook_from_xml('<row r="2"><c r="A2" t="s"><v>9</v></c></row>'),
    ],
    ids=["empty", "cut off", "broken sheet", "missing string"],
)
def test_corrupt_workbook_yields_only_unreadable_marker(spark, content):
    assert decode_rows(spark, TERMINALS, content) == [(None, None, None, None, False)]


def parse_texts(spark, parse_fn, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parse_fn(F.col("text"))).collect())


def test_parse_time(spark):
    valid = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-02-29": at("2024-02-29"),
    }
    invalid = [
        "2023-02-29",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00",
        "2024-3-1",
        "10.03.2024",
    ]
    invalid += [
        " 2024-03-10",
        "2024-03-10\n",
        "2024-03-10 02:30",
        "2024-03-10 02:30:60",
        "0000-01-01",
    ]
    assert parse_texts(spark, parse_time, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_amount(spark):
    valid = {
        "1046,40": "1046.40",
        "7": "7",
        "0.005": "0.01",
        "-0,005": "-0.01",
        "2.0049": "2",
    }
    valid |= {"99999999.994": "99999999.99", "0" * 60 + "1." + "4" * 60: "1.44"}
    invalid = [
        "99999999.995",
        "9" * 60,
        "+1",
        "1.",
        ".5",
        "1e3",
        "1 000,00",
        " 1",
        "1,2,3",
        "١",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert parse_texts(spark, parse_amount, expected) == expected


@pytest.fixture
def mixed_files(spark):
    return create_inbox_df(
        spark,
        {
            "transactions_good.txt": text_file([VALID_FIELDS, [None] * 7]),
            "transactions_bad.txt": text_file(
                [VALID_FIELDS, ["Я" * 12, "soon", "much", *"abcde"]]
            ),
            "transactions_bare.txt": text_file([]),
            "passport_cut.xlsx": b"PK",
            "terminals_wide.xlsx": workbook([["\U0001f3e7" * 6, "KIOSK"]] * 2),
            "Transactions_stray.txt": text_file([["x" * 99]]),
        },
    )


def test_validation_returns_one_result_per_file(mixed_files):
    decoded_by_feed = {feed: staging.decode(mixed_files, feed) for feed in FEEDS}
    assert_same_rows(
        validation.validate_files(mixed_files, decoded_by_feed).drop("feed_date"),
        [
            ("transactions_good.txt", "transactions", True, 2, 0, True),
            ("transactions_bad.txt", "transactions", True, 2, 1, False),
            ("transactions_bare.txt", "transactions", True, 0, 0, True),
            ("passport_cut.xlsx", "blacklist", False, 0, 0, False),
            ("terminals_wide.xlsx", "terminals", True, 2, 2, False),
        ],
    )


def test_rejected_values_have_one_row_per_error(mixed_files):
    assert_same_rows(
        validation.get_rejected_values(
            {feed: staging.decode(mixed_files, feed) for feed in FEEDS}
        ),
        [
            ("transactions_bad.txt", "transaction_id", "Я" * 12, "too_long"),
            ("transactions_bad.txt", "transaction_date", "soon", "bad_date"),
            ("transactions_bad.txt", "amount", "much", "bad_amount"),
            ("transactions_bad.txt", None, None, "extra_fields"),
            ("passport_cut.xlsx", None, None, "unreadable"),
            *[("terminals_wide.xlsx", "terminal_type", "KIOSK", "too_long")] * 2,
        ],
    )


def test_staging_is_overwritten_and_records_unreadable_workbooks(
    spark, warehouse, mixed_files
):
    with warehouse.change() as txn:
        staging.stage(
            txn,
            create_inbox_df(spark, {"passport_old": workbook([[None, "P"]])}),
            BLACKLIST,
        )
    with warehouse.change() as txn:
        staging.stage(txn, mixed_files, BLACKLIST)
    assert warehouse.read("blacklist_staged").isEmpty()
    assert_same_rows(
        warehouse.read("blacklist_staged_unreadable"), [("passport_cut.xlsx", DAY)]
    )


def test_reloading_a_day_overwrites_only_that_day(spark, warehouse, mixed_files):
    next_day_df = create_inbox_df(
        spark, {"transactions_later.txt": text_file([VALID_FIELDS])}, NEXT_DAY
    )
    with warehouse.change() as txn:
        facts.load_facts(txn, mixed_files.union(next_day_df), TRANSACTIONS)
    (quarantined_row,) = warehouse.read("transactions_quarantine").collect()
    assert quarantined_row.file_name == "transactions_bad.txt"
    assert "bad_amount" in [fault.reason for fault in quarantined_row.faults]
    assert warehouse.read("transactions_facts").count() == 4

    with warehouse.change() as txn:
        facts.load_facts(
            txn, create_inbox_df(spark, {"transactions_bare.txt": b"h"}), TRANSACTIONS
        )
    assert_same_rows(
        warehouse.read("transactions_facts").select("feed_date"), [(NEXT_DAY,)]
    )
    assert warehouse.read("transactions_quarantine").isEmpty()


def test_missing_file_misaligns_manifest(spark):
    first_day_df = create_inbox_df(
        spark, dict.fromkeys(["transactions_1.txt", "terminals_1.xlsx"], b"")
    )
    file_names = ["transactions_2.txt", "terminals_2.xlsx", "passport_2.xlsx"]
    inbox_df = first_day_df.union(
        create_inbox_df(spark, dict.fromkeys(file_names, b""), NEXT_DAY)
    )
    assert_same_rows(
        listing.manifest(inbox_df),
        [
            (1, "transactions_1.txt", "passport_2.xlsx", "terminals_1.xlsx", False),
            (2, "transactions_2.txt", None, "terminals_2.xlsx", False),
        ],
    )
    incomplete_df = listing.find_incomplete_drops(inbox_df).drop("last_arrived_at")
    assert_same_rows(incomplete_df, [(DAY, "_1", 1, 0, 1, False)])


def test_drop_folder_parses_feed_date_from_file_name(spark, tmp_path):
    (tmp_path / "transactions 15032024+копия%.txt").write_bytes(b"lines")
    (tmp_path / "notes.txt").write_bytes(b"stray")
    inbox_df = read_drop_folder(spark, str(tmp_path), "ddMMyyyy")
    files_by_name = {row.file_name: row for row in inbox_df.collect()}
    assert files_by_name["transactions 15032024+копия%.txt"].feed_date == DAY
    assert files_by_name["notes.txt"].content == b"stray"

    (tmp_path / "notes.txt").unlink()
    assert inbox_df.filter(F.col("feed_date") == DAY).collect()[0].content == b"lines"

    (tmp_path / "terminals.xlsx").write_bytes(b"undated")
    with pytest.raises(Exception, match="terminals.xlsx"):
        read_drop_folder(spark, str(tmp_path), "ddMMyyyy").collect()


@pytest.mark.parametrize(
    ("prefix", "stage", "load"),
    [
        ("passport", inbox.stage_blacklist_workbooks, inbox.load_blacklist_facts),
        ("terminals", inbox.stage_terminal_workbooks, inbox.load_terminal_facts),
    ],
)
def test_sample_workbooks_match_reference(spark, medium_dir, prefix, stage, load):
    feed_files = [
        file for file in by_hand.read_staged_files(medium_dir) if file.feed == prefix
    ]
    expected_staged = [
        (file.name, file.day, *row) for file in feed_files for row in file.rows
    ]
    assert_same_rows(stage(spark, medium_dir), expected_staged)
    expected_facts = [(*row, file.day) for file in feed_files for row in file.valid]
    assert_same_rows(load(spark, medium_dir), expected_facts)


def test_sample_validation_results_match_reference(spark, medium_dir):
    expected = {
        file.name: (file.readable, len(file.rows), len(file.rows) - len(file.valid))
        for file in by_hand.read_staged_files(medium_dir)
    }
    results = inbox.feed_file_validation(spark, medium_dir).collect()
    assert {
        row.file_name: (row.readable, row.n_rows, row.n_bad) for row in results
    } == expected
    invalid_files = {
        row.file_name for row in inbox.feed_rejected_values(spark, medium_dir).collect()
    }
    assert invalid_files == {row.file_name for row in results if not row.passes}
