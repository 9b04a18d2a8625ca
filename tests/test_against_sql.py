"""Each query with an independent SQL statement beside its code gives the
same rows in DuckDB over the same tables."""

import decimal
import glob
import os

import duckdb
import pytest

from shiftwise import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "shiftwise", "operators")
STATEMENTS = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for f in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        res = con.execute(fh.read())
    cols = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, base).select(*cols).collect()),
                 key=repr)
    assert len(got) == len(expected)
    assert got == expected
