"""End-to-end CLI tests, from input files to the store and its downstream consumers."""

import json

import pytest

from streetbook.cli import main
from streetbook.runtime import session_setting
from streetbook.sinks.database import JDBC_CONFIG_PREFIX, configured_database
from tests import made_up


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main(list(map(str, args)), spark)
        stdout = capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout else None

    return run_command


def write_snapshot(snapshot_dir, snapshot, version):
    snapshot_dir.mkdir()
    for name, content in made_up.make_snapshot_files(snapshot).items():
        (snapshot_dir / name.lower()).write_bytes(content)
    (snapshot_dir / ".headers").write_text(made_up.headers(version))
    return "--snapshot", snapshot_dir, "--headers", snapshot_dir / ".headers"


def test_loads_snapshot_with_custom_file_names(spark, run, tmp_path):
    file_args = []
    for i, (name, content) in enumerate(
        made_up.make_snapshot_files(made_up.make_initial_snapshot()).items()
    ):
        (tmp_path / f"Part{i}.dbf").write_bytes(content)
        file_args += [f"--{name.removesuffix('.DBF').lower()}-file", f"part{i}.DBF"]
    (tmp_path / "headers").write_text(made_up.headers("A"))
    snapshot_args = (
        "--snapshot",
        tmp_path,
        "--headers",
        tmp_path / "headers",
        *file_args,
    )
    with configured_database(spark) as database, session_setting(
        spark, JDBC_CONFIG_PREFIX + "url", database.url
    ):
        for command in (
            ("refresh", "--store", tmp_path / "store"),
            ("refresh-database", "--faults", tmp_path / "bad"),
        ):
            assert list(run(*command, *snapshot_args)[1]["rows"].values()) == [
                9,
                3,
                1,
                5,
                13,
                5,
            ]


def test_corrupt_snapshot_returns_nonzero_exit_code(run, tmp_path):
    snapshot_args = write_snapshot(tmp_path / "a", made_up.make_initial_snapshot(), "A")
    (tmp_path / "a" / "flats.dbf").write_bytes(b"")
    exit_code, report = run("refresh", "--store", tmp_path / "store", *snapshot_args)
    assert (exit_code, report["outcome"]) == (1, "failed")


def test_query_writes_result_as_parquet(spark, run, small_sample_dir, tmp_path):
    assert (
        run(
            "query",
            "latest_version",
            "--data",
            small_sample_dir,
            "--output",
            tmp_path / "result",
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_watch_commits_nothing_without_new_data(run, store, awkward_dir):
    for _ in range(2):
        assert (
            run("watch", "fetch_health", "--store", store.root, "--data", awkward_dir)[
                0
            ]
            == 0
        )
    assert store.edition().number == 1
