"""Tests for the command-line interface."""

from semblance.cli import discover_jobs, main
from tests.helpers import collect_by_key


def test_list_command_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_job_command_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "job",
            "latest_model_version",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_by_key(spark.read.parquet(str(tmp_path / "out")))[
        "shop.vision.lookalike"
    ] == ("10", None)
