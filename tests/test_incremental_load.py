"""Tests for incremental load and catch-up steps, including failures between steps."""

import time
from dataclasses import replace

import pytest
from starwake.jobs.compaction import compact_warehouse
from starwake.jobs.incremental import LoadOptions
from starwake.plans.checks import validate_incremental_load
from starwake.sources.json_lines import import_lines
from tests.support.brute_force import derived
from tests.support.builders import RUN_TIME, fact, stored
from tests.support.rows import parse_utc, frame

OPTIONS = LoadOptions(run_time=RUN_TIME)
APRIL = parse_utc("2025-04-01")


def test_load_options_reject_zero_batch_size():
    with pytest.raises(ValueError, match="batch_size"):
        LoadOptions(batch_size=0)
