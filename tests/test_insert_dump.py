import datetime as dt
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of, write_table
from tijera import schemas
from tijera.sources import insert_dump as d
from tijera.sources.tables import read_table

VALUE = r"'(?:[^']|'')*'|[Nn][Uu][Ll][Ll]|-?[0-9]+(?:\.[0-9]+)?"
STMT = re.compile(r"^\s*INSERT\s+INTO\s+([A-Za-z_][A-Za-z0-9_]*)\s*\(([^()]*)\)\s*VALUES\s*\((.*)\)\s*;\s*$",
                  re.I | re.S)


def _brute(line):
    m = STMT.match(line)
    if not m:
        return None, False, None
    t, cols, vals = m.group(1).lower(), m.group(2), m.group(3)
    if t not in schemas.OPERATIONAL or not re.fullmatch(rf"\s*(?:{VALUE})(?:\s*,\s*(?:{VALUE}))*\s*", vals, re.S):
        return None, False, None
    names = [c.strip().lower() for c in cols.split(",")]
    toks = re.findall(f"({VALUE})", vals)
    if any(n not in schemas.columns(t) for n in names) or len(names) != len(toks):
        return None, False, None
    values = [None if x.upper() == "NULL" else (x[1:-1].replace("''", "'") if x.startswith("'") else x) for x in toks]
    row = {n: values[names.index(n)] if n in names else None for n in schemas.columns(t)}
    ok = all(row[c] is not None for c in schemas.required_columns(t))
    for f in schemas.SCHEMAS[t].fields:
        v = row[f.name]
        if v is None:
            continue
        if f.name in ("hora_inicio", "hora_fin"):
            mm = re.fullmatch(r"([0-9]{2}):([0-5][0-9]):([0-5][0-9])", v)
            ok &= bool(mm) and int(mm.group(1)) <= 23
        elif f.dataType.simpleString() in ("bigint", "int"):
            ok &= bool(re.fullmatch(r"-?[0-9]+", v))
        elif f.dataType.simpleString().startswith("decimal"):
            ok &= bool(re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v))
        elif f.dataType.simpleString() == "date":
            try:
                ok &= bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)) and bool(dt.date.fromisoformat(v))
            except ValueError:
                ok = False
    return t, ok, [row[c] for c in schemas.columns(t)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_dir, tmp_root, scale):
    root = f"{data_dir}/{scale}"
    lines = pq.read_table(f"{root}/volcado_sql.parquet").to_pylist()
    expected = {}
    for r in lines:
        if r["texto"].strip() == "" or r["texto"].lstrip().startswith("--"):
            continue
        expected[r["id_linea"]] = _brute(r["texto"])
    got = {r.id_linea: (r.tabla, r.ok, None if r.valores is None else list(r.valores))
           for r in d.ingest_dump_into(spark, root, tmp_root).collect()}
    assert got == expected
    assert any(v[1] for v in got.values())
    accepted = sum(1 for v in got.values() if v[1] and v[0] == "cita")
    assert read_table(spark, tmp_root, "cita").count() == accepted
    assert spark.read.parquet(f"{tmp_root}/cuarentena_volcado.parquet").count() == sum(1 for v in got.values() if not v[1])


@pytest.mark.parametrize("table", ["producto", "clientes", "cita", "empleados", "cita_detalle", "sede_pelu"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_round_trip(spark, data_dir, tmp_root, table, scale):
    src = read_table(spark, f"{data_dir}/{scale}", table)
    lines = d.write_dump(src, table, os.path.join(tmp_root, "lines"))
    assert lines.count() == src.count()
    parsed = d.parse_lines(lines.select(
        (__import__("pyspark.sql.functions", fromlist=["x"]).monotonically_increasing_id()).alias("id_linea"),
        __import__("pyspark.sql.functions", fromlist=["x"]).lit("f").alias("archivo"), "texto"))
    assert parsed.where("NOT ok").count() == 0
    assert rows_of(d.typed_rows(parsed, table)) == rows_of(src)


def test_export_quotes_nulls_and_refuses_line_breaks(spark, tmp_root):
    # Made-up products with the text a dump must protect.
    rows = [dict(id_prod=1, nombre_prod="O'Neil", precio_prod=decimal.Decimal("10.50")),
            dict(id_prod=2, nombre_prod="a, b", precio_prod=decimal.Decimal("1")),
            dict(id_prod=3, nombre_prod="Ñandú", precio_prod=decimal.Decimal("2")),
            dict(id_prod=4, nombre_prod=None, precio_prod=decimal.Decimal("3")),
            dict(id_prod=5, nombre_prod="NULL", precio_prod=decimal.Decimal("4")),
            dict(id_prod=6, nombre_prod="two\nlines", precio_prod=decimal.Decimal("5"))]
    df = write_table(spark, tmp_root, "producto", rows)
    texts = {r.texto for r in d.insert_lines(df, "producto").collect()}
    assert "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (1, 'O''Neil', '10.50');" in texts
    assert "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (4, NULL, '3.00');" in texts
    assert "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (5, 'NULL', '4.00');" in texts
    assert len(texts) == 5


def test_planted_lines(spark, tmp_root):
    # Made-up seed lines: quoting variants, a comment, a blank, a cut-off line and bad values.
    lines = [
        "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES ('7', 'O''Neil, a', 4990);",
        "insert  into  PRODUCTO (precio_prod, id_prod, nombre_prod) values ('12.50', 8, NULL);",
        "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (9, 'NULL', 1);",
        "-- INSERT INTO producto (id_prod) VALUES (1);",
        "   ",
        "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (10, 'cut",
        "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (11, 'x', 'gratis');",
        "INSERT INTO producto (id_prod, nombre_prod) VALUES (12, 'x');",
        "INSERT INTO nada (id) VALUES (1);",
    ]
    write_table(spark, tmp_root, "volcado_sql", [dict(id_linea=i, archivo="f.sql", texto=t) for i, t in enumerate(lines)])
    got = {r.id_linea: (r.tabla, r.ok, r.valores) for r in d.ingest_dump_into(spark, tmp_root, tmp_root + "/out").collect()}
    assert got[0] == ("producto", True, ["7", "O'Neil, a", "4990"])
    assert got[1] == ("producto", True, ["8", None, "12.50"])
    assert got[2] == ("producto", True, ["9", "NULL", "1"])
    assert 3 not in got and 4 not in got
    assert got[5] == (None, False, None)
    assert got[6][:2] == ("producto", False)
    assert got[7] == ("producto", False, ["12", "x", None])
    assert got[8] == (None, False, None)
    typed = {r.id_prod: (r.nombre_prod, r.precio_prod) for r in read_table(spark, tmp_root + "/out", "producto").collect()}
    assert typed == {7: ("O'Neil, a", decimal.Decimal("4990.00")), 8: (None, decimal.Decimal("12.50")),
                     9: ("NULL", decimal.Decimal("1.00"))}


@pytest.mark.parametrize("table", ["producto", "clientes", "cita", "empleados", "sede_pelu", "servicio", "cita_detalle"])
def test_export_matches_sql(spark, data_dir, compare, tmp_root, table):
    root = f"{data_dir}/odd"
    lines = d.write_dump(read_table(spark, root, table), table, os.path.join(tmp_root, table))
    assert compare(lines, root, d.insert_lines_sql(table))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_sql(spark, data_dir, compare, tmp_root, scale):
    root = f"{data_dir}/{scale}"
    assert compare(d.ingest_dump_into(spark, root, tmp_root), root, d.INSERT_DUMP_INGEST_SQL)


def test_export_writes_compressed_lines(spark, sf001, tmp_root):
    path = os.path.join(tmp_root, "cita.sql")
    lines = d.write_dump(read_table(spark, sf001, "cita"), "cita", path)
    text = sum(len(r.texto) + 1 for r in lines.collect())
    written = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    assert lines.count() == read_table(spark, sf001, "cita").count() and 0 < written < text / 4
