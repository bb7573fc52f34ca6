"""Shared test helpers: DuckDB comparison and tiny table fixtures."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tijera import schemas

TABLES = list(schemas.OPERATIONAL) + ["ingreso_clientes", "ingreso_empleados", "ingreso_citas", "ingreso_catalogo",
                                      "volcado_sql", "horario_sede", "turno_emple"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            pattern = path if os.path.isfile(path) else os.path.join(path, "**", "*.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def compare_with_sql(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    exp = sorted((tuple(norm(x) for x in r) for r in expected), key=sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
    return got


def write_table(spark, root: str, table: str, rows):
    """Write made-up rows as one table with its declared schema."""
    df = spark.createDataFrame(rows, schemas.SCHEMAS[table])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{table}.parquet"))
    return df
