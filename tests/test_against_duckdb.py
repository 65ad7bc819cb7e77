"""Every job with a DuckDB statement of its result is compared with it, row for row, on the
smallest data folder and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from vintage.plans import analysis, history, population
from vintage.plans import analysis_duckdb as asql


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        # Spark returns naive local times, DuckDB aware ones; compare both in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in folder.glob("*.parquet"):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_seasonal_adjustment_matches_duckdb(spark, data_root, folder_name):
    """Its means depend on the order of adding, so they are compared with a tolerance."""
    folder = data_root / folder_name
    got = {tuple(r)[:4]: r[4] for r in analysis.seasonally_adjusted_quarters(spark, str(folder)).collect()}
    expected = {r[:4]: r[4] for r in _duckdb_rows(folder, asql.SEASONALLY_ADJUSTED_QUARTERS)}
    assert got.keys() == expected.keys() and all(math.isclose(got[k], expected[k], abs_tol=1e-9) for k in expected)
