"""End-to-end CLI tests, from ingesting crawl data to publishing reports."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from repotide import cli
from repotide.catalog import QUERIES
from tests.helpers import (
    lines,
    make_records,
    make_release_body,
    rows_of,
    write_store,
    write_table,
)

STARS = make_records(
    "repo_id user_id starred_at", (1, 1, "2024-05-01"), (1, 1, "2024-06-03")
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def folder(tmp_path):
    new_star = {"user_id": 1, "starred_at": "2025-04-02T00:00:00Z"}
    return write_store(
        tmp_path / "store",
        users=make_records("id type", (1, "User")),
        stars=STARS,
        activity_exports=lines((2, "stars", "2025-04-03", new_star)),
        api_responses=make_records(
            "response_id repo_id fetched_at status body",
            (1, 2, "2025-04-03", 200, make_release_body(v1={"a.zip": 40})),
        ),
    )


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


def test_date_and_grain_options_are_passed_to_query(spark, run, folder, tmp_path):
    options = f"--grain monthly --start 2024-06-15 --output {tmp_path}/out"
    run(f"query stars_total --store {folder} {options}")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [(1, "2024-Jun", 1, 1)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query star_bursts --store {} --since 2024-01-01", "does not take --since"),
        ("query star_bursts --store {}/nowhere", "missing in"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, folder, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        run(command.format(folder))
    assert complaint in capsys.readouterr().err


def test_refresh_replaces_report_and_makes_loaded_data_queryable(run, folder, tmp_path):
    def read_report(stdout: str) -> dict:
        part_files = Path(urlparse(stdout.strip()).path).glob("part-*.json")
        documents = [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]
        return {document["repo_id"]: document for document in documents}

    options = f"--store {folder} --output {tmp_path}/site"
    report_output = run(f"report {options} --run-time 2025-03-31T12:00:00Z")
    refresh_output = run(
        f"refresh --landing {folder} {options} --run-time 2025-04-04T01:00:00+02:00"
    )
    assert read_report(report_output).keys() == {1}
    manifest = json.loads((tmp_path / "site" / "current.json").read_text())
    current_files = [
        tmp_path / "site" / manifest["folder"] / name for name in manifest["files"]
    ]
    assert current_files == sorted(Path(refresh_output.strip()).glob("part-*.json"))
    assert read_report(refresh_output)[2]["summary"]["downloads"] == 40
    assert read_report(refresh_output)[2]["updated_at"] == "2025-04-03T23:00:00Z"
    assert run(f"superseded {tmp_path}/site/reports") == report_output
    assert "2025-W13" in run(f"query stars_new --store {folder}")


def test_missing_dumps_directory_fails_before_any_write(run, folder, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"load --landing {folder} --store {tmp_path}/new --dumps {folder}x")
    assert "no dumps in" in capsys.readouterr().err
    assert not (tmp_path / "new").exists()


def test_query_filters_by_repository(run, tmp_path):
    store_dir = write_store(
        tmp_path,
        repos=make_records("id full_name", (1, "a/one"), (2, "a/two")),
        users=make_records("id type", (1, "User")),
        stars=STARS + make_records("repo_id user_id starred_at", (2, 1, "2025-01-08")),
    )
    output = run(f"query stars_new --store {store_dir} --repository a/two")
    assert "2025-W01" in output and "2024" not in output


def test_stream_processes_available_landing_files(run, folder, tmp_path):
    write_table(tmp_path / "landing" / "stars" / "1.parquet", "stars", STARS)
    options = f"--landing {tmp_path}/landing --store {folder}"
    output = run(f"stream star_totals {options} --start 2024-06-01")
    assert "2024-06-03" in output and "2024-04-29" not in output
