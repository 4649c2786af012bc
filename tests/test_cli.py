"""End-to-end CLI tests, from input files on disk to warehouse tables."""

import pytest

from swipewatch import cli
from swipewatch.fraud.report import read_report
from tests import by_hand, tangled
from tests.support import assert_same_rows, fetch_sql_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def one_day(tmp_path):
    """Return a data directory with no terminal history, and the files for its only inbox day."""
    tables = tangled.tables(seed=1)
    files = [file for file in tables["inbox_files"] if file[1] == tangled.DAYS[0]]
    overrides = {"inbox_files": files, "terminal_history": []}
    return write_tables(tmp_path / "data", **tables | overrides), files


def drop(landing_dir, files):
    landing_dir.mkdir(exist_ok=True)
    for name, _, _, content in files:
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.get_jobs())


def test_run_passes_options_and_writes_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data", small_dir, "--at", "2030-01-01", "--output", output_path]
    cli.main(["run", "terminals_as_of", *options])
    current_terminals_sql = """SELECT COLUMNS('terminal_.*') FROM terminal_history
                    WHERE deleted_flg = 0 AND year(effective_to) = 2999"""
    assert_same_rows(
        spark.read.parquet(output_path),
        fetch_sql_rows(small_dir, current_terminals_sql),
    )


def test_run_rejects_unsupported_job_option(small_dir):
    with pytest.raises(SystemExit, match="does not take --last-day"):
        cli.main(
            ["run", "feed_manifest", "--data", small_dir, "--last-day", "2024-03-01"]
        )


def test_load_requires_all_files_and_preserves_landing_dir(
    one_day, tmp_path, warehouse, capsys
):
    data_dir, files = one_day
    landing_dir = tmp_path / "drop"
    command = [
        "load",
        drop(landing_dir, files[1:]),
        "--bank",
        data_dir,
        "--warehouse",
        warehouse.root,
    ]
    with pytest.raises(SystemExit, match="lacks files"):
        cli.main(command)
    drop(landing_dir, files[:1])
    cli.main(command)
    assert_same_rows(read_report(warehouse.snapshot()), by_hand.build_report(data_dir))
    assert len(list(landing_dir.iterdir())) == len(files)

    cli.main(["status", "--warehouse", warehouse.root])
    assert "transactions_history" in capsys.readouterr().out


def test_reload_undoes_rollback_and_reset_preserves_archive(
    one_day, tmp_path, warehouse
):
    data_dir, files = one_day
    warehouse_args = ["--warehouse", warehouse.root]
    bank_args = ["--bank", data_dir]
    cli.main(["load", drop(tmp_path / "drop", files), *warehouse_args, *bank_args])
    cli.main(["rollback", "2024-01-01", *warehouse_args])
    assert read_report(warehouse.snapshot()).isEmpty()
    cli.main(["reload", *warehouse_args, *bank_args])
    assert_same_rows(read_report(warehouse.snapshot()), by_hand.build_report(data_dir))
    cli.main(["reset", *warehouse_args])
    assert warehouse.read("terminals_history").isEmpty()
    assert warehouse.read("archive").count() == len(files)


def test_watch_loads_day_after_all_listed_files_arrive(one_day, tmp_path, warehouse):
    data_dir, files = one_day
    command = ["watch", drop(tmp_path / "drop", files[:3]), "--bank", data_dir]
    command += [
        "--listing",
        f"{data_dir}/inbox_files.parquet",
        "--warehouse",
        warehouse.root,
    ]
    cli.main(command)
    assert read_report(warehouse.snapshot()).isEmpty()
    drop(tmp_path / "drop", files[3:])
    cli.main(command)
    assert_same_rows(read_report(warehouse.snapshot()), by_hand.build_report(data_dir))
