"""Tests for the command-line interface."""

import pytest

from depotkit import cli
from depotkit.catalog import ENTRY_POINTS
from tests.support import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_entry_point_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in ENTRY_POINTS)
    for name in ENTRY_POINTS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
