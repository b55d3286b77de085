import datetime
import math

import duckdb

from tests.conftest import TABLES, data_dir


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def duck(folder: str, sql: str, extra_views=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(folder)}/{t}.parquet'")
    for name, (cols, rows) in (extra_views or {}).items():
        con.execute(f"CREATE TABLE {name} ({cols})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(rows[0]))})",
                            [list(r) for r in rows])
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(spark_df, duck_result, digits=9):
    cols, rows = duck_result
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect(), digits)
    want = normalized(rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
