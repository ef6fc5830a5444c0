"""Tests for the CLI, from the initial refresh to daily operation."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwake.cli import build_parser
from starwake.cli.commands import COMMANDS
from starwake.queries.catalog import QUERIES
from tests.support.builders import make_order_line
from tests.support.rows import deliver

STORE_ARGS = "--staging @staging --warehouse @warehouse"
FEED_ARGS = "--files @inbox --progress @progress"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert COMMANDS[command][0].__doc__.split()[0] in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_parser_applies_defaults_and_rejects_invalid_arguments():
    def parse_command(command):
        return build_parser().parse_args(command.split())

    assert parse_command(f"load {STORE_ARGS}").batch_size == 1000
    assert parse_command(f"ingest {FEED_ARGS} --staging s").interval == "5 seconds"
    with pytest.raises(SystemExit, match="2"):
        parse_command(f"load {STORE_ARGS} --batch-size 0")
