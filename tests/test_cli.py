"""Test the command-line interface."""

import json
from dataclasses import asdict

import pytest

from bibliomill.cli import COMMANDS, main
from bibliomill.queries import named_queries
from bibliomill.queries.inputs import PREPRINT_SITE


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_queries_are_listed(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )


def test_runs_job_and_query(spark, odd_folder, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("bibliomill.cli.build_session", lambda settings: spark)
    pages_path = f"{odd_folder}/listing_pages.parquet"
    output_path = str(tmp_path / "frontier")
    main(
        [
            "plan-resume",
            "--pages",
            pages_path,
            "--output",
            output_path,
            "--site",
            json.dumps(asdict(PREPRINT_SITE)),
        ]
    )
    main(["show", "--location", output_path])
    assert json.loads(capsys.readouterr().out)["tables"] == ["searches", "to_resume"]

    main(
        [
            "query",
            "--name",
            "row_counts",
            "--tables",
            odd_folder,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).first().loaded == 240
