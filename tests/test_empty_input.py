"""Every analytic and job runs on tables that exist but hold no rows."""

from __future__ import annotations

import pytest

from paddock.__main__ import available
from paddock.sources import schemas

TABLES = {
    "race_results": schemas.RESULTS,
    "race_calendar": schemas.RACES,
    "driver_roster": schemas.DRIVERS,
    "team_roster": schemas.TEAMS,
    "feed_documents": schemas.FEED_DOCUMENTS,
}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", sorted(available()))
def test_runs_on_empty_tables(spark, empty_root, name):
    df = available()[name](spark, empty_root)
    rows = df.collect()
    if name == "validate_results":
        assert {r.check: r.violations for r in rows} == {
            "null_points": 0, "null_position": 0, "position_mismatch": 0, "unclassified": 0, "unknown_driver": 0,
            "unknown_team": 0, "unknown_race": 0, "repeated_row": 0, "shared_result_id": 0}
    elif name in ("ingest_refresh", "refresh_marts", "full_refresh", "publish_views", "export_raw_tables_csv"):
        assert rows and all(r["rows"] == 0 for r in rows)
    else:
        assert rows == []
