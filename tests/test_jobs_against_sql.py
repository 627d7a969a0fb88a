"""Tests that every job expressible in SQL returns the same result as its reference query."""

from pathlib import Path

import pytest

import martwright
from martwright.jobs import JOBS
from martwright.plain_sql import load_sql
from tests.support import assert_matches_sql

SQL_FILE_NAMES = {
    path.stem for path in Path(martwright.__file__).parent.glob("*/sql/*.sql")
}
WITH_SQL = [name for name in JOBS if name in SQL_FILE_NAMES]
WITHOUT_SQL = [name for name in JOBS if name not in SQL_FILE_NAMES]

# Jobs that switch strategy when a join side is too large to broadcast or there are many partitions.
SIZE_DEPENDENT = [
    "relationship_test_failures",
    "customer_value_ranking",
    "customer_order_history",
    "remarks_refresh_changes",
    "scan_snapshot_upsert",
    "deferral_refresh",
    "deviation_refresh",
    "customer_reference_refresh",
    "scan_latest_remark",
    "referee_rings",
]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    source = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, source), source, load_sql(name))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_job_matches_reference_sql_without_broadcasts(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, load_sql(name))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_without_sql_handles_empty_tables(spark, empty, name):
    expected_row_counts = {"mart_column_catalog": 16, "approx_scan_column_profile": 19}
    assert len(JOBS[name](spark, empty).collect()) == expected_row_counts.get(name, 0)


def test_load_sql_rejects_unknown_name():
    with pytest.raises(KeyError):
        load_sql("no_such_statement")
