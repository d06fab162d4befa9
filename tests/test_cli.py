"""Test CLI option parsing, argument validation and job discovery."""

import inspect
import json
from datetime import UTC, date, datetime

import pytest

from tenorline import cli
from tenorline.plans import dashboard, tags
from tests.support import parse_utc


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def always_negative_model():
    return lambda sentences: [-1] * len(sentences)


def test_job_options_are_parsed_to_declared_types():
    assert cli.parse_job_options(
        dashboard.result_page, ["page=2", "descending=false", "now=2024-01-01T00:00Z"]
    ) == {
        "page": 2,
        "descending": False,
        "now": parse_utc("2024-01-01"),
    }
    assert (
        datetime.now(UTC)
        <= cli.parse_job_options(dashboard.tag_cloud, [])["now"]
        <= datetime.now(UTC)
    )
    options = cli.parse_job_options(
        tags.daily_tag_rollup, ["days=2024-03-01,2024-03-02"]
    )
    assert options == {"days": (date(2024, 3, 1), date(2024, 3, 2))}


@pytest.mark.parametrize(
    "command",
    ["produce --source a --out b", "run no_such_job a", "run tag_cloud a colour=red"],
)
def test_invalid_arguments_fail_fast(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())


def test_every_job_is_listed_and_requires_only_spark_and_data_dir(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_jobs())
    for job in cli.discover_jobs().values():
        required = [
            p.name
            for p in inspect.signature(job).parameters.values()
            if p.default is p.empty
        ]
        assert required == ["spark", "data_dir"]
