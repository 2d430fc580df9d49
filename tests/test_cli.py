from pathlib import Path

import pytest

from closepass import cli
from closepass.jobs import JOBS
from tests.builders import feed_from_records, message, record, response, stored_row
from tests.compare import list_files_by_write


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_passes_options_to_job_and_saves_result(spark, data, output):
    data_dir = data(
        stored_approaches=[stored_row(name, distance=1e6 + ord(name)) for name in "abc"]
    )
    cli.main(
        ["closest_approaches_per_day", data_dir, "--places", "2", "--save", output]
    )
    assert sorted(row.name for row in spark.read.parquet(output).collect()) == [
        "a",
        "b",
    ]


def test_parses_date_options_and_prints_result(data, output, capsys):
    data_dir = data(
        feed_responses=[
            response(
                1, feed_from_records(record("wanted", "2024-03-05"), record("unwanted"))
            )
        ]
    )
    cli.main(
        [
            "reload_date_range",
            data_dir,
            "--first-day",
            "2024-03-01",
            "--last-day",
            "2024-03-09",
        ]
    )
    stdout = capsys.readouterr().out
    assert "wanted" in stdout and "unwanted" not in stdout


def test_accepts_stream_settings_as_options(spark, data, output):
    data(topic_messages=[message(0, record())])
    data_dir = data(topic_messages=[message(1, record())])
    cli.main(
        [
            "validated_topic_load",
            data_dir,
            "--output",
            output,
            "--batch-size",
            "1",
            "--show",
            "0",
        ]
    )
    assert len(list_files_by_write(f"{output}/accepted")) == 2


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out
    assert f"`{name}`" in Path(__file__).parents[1].joinpath("README.md").read_text(
        encoding="utf-8"
    )
