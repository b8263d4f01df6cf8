"""Compare rows of Spark with rows of DuckDB."""

import os

import duckdb


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con.execute(sql).fetchall()


def normalized(value):
    """A value in a form that compares equal between Spark and DuckDB results."""
    import datetime
    import math
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return ("ts", int(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, dict):
        return tuple(normalized(x) for x in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalized(x) for x in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_multiset(rows):
    return sorted((tuple(normalized(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, repr(x)) for x in r))
