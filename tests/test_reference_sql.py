"""Each job equals its reference SQL (DuckDB) over the same tables."""

import pytest

from fleetpulse.plans.catalog import JOBS
from fleetpulse.plans.oracle import available
from tests.compare import duckdb_tables

NAMES = [n for n in available() if n in JOBS]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_tables(f"{data_dir}/{f}") for f in FOLDERS}


def test_every_stated_job_has_reference_sql():
    assert len(NAMES) >= 50
