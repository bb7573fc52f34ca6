import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tijera.operators.keys import assign_keys
from tijera.plans import ingest
from tijera.sources.tables import read_table

MONEY = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


def _date_ok(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _time_ok(v):
    if v is None:
        return False
    m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9])", v) or re.fullmatch(r"([0-9]{2}):([0-5][0-9]):([0-5][0-9])", v)
    return bool(m) and int(m.group(1)) <= 23


def _money_ok(v):
    return v is not None and bool(MONEY.fullmatch(v))


def _distinct(root, table):
    rows = {}
    for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
        rows.setdefault(r["id_envio"], r)
    return list(rows.values())


def _keys(root, table, col):
    return set(pq.read_table(f"{root}/{table}.parquet", columns=[col]).column(col).to_pylist())


def _check_numbering(subs, verdict, key, start):
    accepted = sorted((s["enviado_en"], s["id_envio"]) for s in subs if not verdict[s["id_envio"]][1])
    got = {s: verdict[s][0] for _, s in accepted}
    assert [got[s] for _, s in accepted] == list(range(start, start + len(accepted)))
    assert all(verdict[s["id_envio"]][0] is None for s in subs if verdict[s["id_envio"]][1])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_customers_brute_force(spark, data_dir, tmp_root, scale):
    root = f"{data_dir}/{scale}"
    subs = _distinct(root, "ingreso_clientes")
    got = {r.id_envio: (r.id_cliente, list(r.columnas_error))
           for r in ingest.ingest_customers_into(spark, root, tmp_root).collect()}
    assert set(got) == {s["id_envio"] for s in subs}
    text = ["nombre_cliente", "apellido_cliente", "direccion_cliente", "comuna_cliente", "region_cliente"]
    for s in subs:
        exp = [c for c in text if s[c] is None]
        if s["sexo"] is None or len(s["sexo"]) > 1:
            exp.append("sexo")
        if not _date_ok(s["fecha_nacimiento"]):
            exp.append("fecha_nacimiento")
        if s["rut_cliente"] is None:
            exp.append("rut_cliente")
        assert got[s["id_envio"]][1] == exp, s
    _check_numbering(subs, got, "id_cliente", max(_keys(root, "clientes", "id_cliente")) + 1)
    appended = read_table(spark, tmp_root, "clientes")
    assert appended.count() == sum(1 for v in got.values() if not v[1])
    assert any(v[1] for v in got.values()) and any(not v[1] for v in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_appointments_brute_force(spark, data_dir, tmp_root, scale):
    root = f"{data_dir}/{scale}"
    subs = _distinct(root, "ingreso_citas")
    known = {"id_sede": _keys(root, "sede_pelu", "id_sede"), "id_emple": _keys(root, "empleados", "id_emple"),
             "id_cliente": _keys(root, "clientes", "id_cliente")}
    got = {r.id_envio: (r.id_cita, list(r.columnas_error), r.hora_inicio, r.total)
           for r in ingest.ingest_appointments_into(spark, root, tmp_root).collect()}
    for s in subs:
        exp = []
        for c in ("id_sede", "id_emple", "id_cliente"):
            v = s[c]
            if v is None or not re.fullmatch(r"[0-9]+", v) or int(v) not in known[c]:
                exp.append(c)
        exp += [c for c in ("hora_inicio", "hora_fin") if not _time_ok(s[c])]
        if not _date_ok(s["fecha_cita"]):
            exp.append("fecha_cita")
        if not _money_ok(s["total"]):
            exp.append("total")
        assert got[s["id_envio"]][1] == exp, s
        if not exp:
            parts = [int(x) for x in s["hora_inicio"].split(":")] + [0]
            assert got[s["id_envio"]][2] == parts[0] * 3600 + parts[1] * 60 + parts[2]
    _check_numbering(subs, {k: v[:2] for k, v in got.items()}, "id_cita", max(_keys(root, "cita", "id_cita")) + 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_employees_brute_force(spark, data_dir, tmp_root, scale):
    root = f"{data_dir}/{scale}"
    subs = _distinct(root, "ingreso_empleados")
    salons = _keys(root, "sede_pelu", "id_sede")
    got = {r.id_envio: (r.id_emple, list(r.columnas_error), r.id_sede)
           for r in ingest.ingest_employees_into(spark, root, tmp_root).collect()}
    text = ["nombre_emple", "direccion_emplea", "comuna_emple", "region_emplea", "apellido_emple", "rut_emplea", "cargo"]
    for s in subs:
        exp = [c for c in text if s[c] is None]
        if not _money_ok(s["sueldo"]):
            exp.append("sueldo")
        v = s["id_sede"]
        blank = v is None or v == ""
        if not blank and (not re.fullmatch(r"[0-9]+", v) or int(v) not in salons):
            exp.append("id_sede")
        assert got[s["id_envio"]][1] == exp, s
        if not exp:
            assert got[s["id_envio"]][2] == (max(salons) if blank else int(v))
    _check_numbering(subs, {k: v[:2] for k, v in got.items()}, "id_emple", max(_keys(root, "empleados", "id_emple")) + 1)


@pytest.mark.parametrize("form,table,key", [("servicio", "servicio", "id_serv"), ("producto", "producto", "id_prod"),
                                            ("sede", "sede_pelu", "id_sede")])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_catalogue_brute_force(spark, data_dir, tmp_root, scale, form, table, key):
    root = f"{data_dir}/{scale}"
    subs = [s for s in _distinct(root, "ingreso_catalogo") if s["formulario"] == form]
    got = {r[0]: (r[1], list(r[2])) for r in ingest.ingest_catalogue_into(spark, root, tmp_root, form).collect()}
    assert set(got) == {s["id_envio"] for s in subs}
    for s in subs:
        if form == "servicio":
            exp = (["tipo_serv"] if s["nombre"] is None else []) + ([] if _money_ok(s["precio"]) else ["precio_serv"])
        elif form == "producto":
            exp = [] if _money_ok(s["precio"]) else ["precio_prod"]
        else:
            exp = [t for c, t in (("nombre", "nombre_pelu"), ("direccion", "direccion_pelu"), ("comuna", "comuna_pelu"))
                   if s[c] is None]
        assert got[s["id_envio"]][1] == exp, s
    _check_numbering(subs, got, key, max(_keys(root, table, key)) + 1)


def test_assign_keys_independent_of_partitioning(spark):
    # Made-up submissions, three per second, to exercise ties on the time stamp.
    df = spark.range(0, 5000).selectExpr("id AS id_envio", "timestamp_seconds(5000 - id DIV 3) AS enviado_en")
    a = {r.id_envio: r.k for r in assign_keys(df, ["enviado_en", "id_envio"], 10, "k", partitions=7).collect()}
    b = {r.id_envio: r.k for r in assign_keys(df.repartition(3), ["enviado_en", "id_envio"], 10, "k", partitions=2).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(10, 5010))
    order = sorted(a, key=lambda i: (5000 - i // 3, i))
    assert [a[i] for i in order] == list(range(10, 5010))


def test_assign_keys_empty_target_starts_at_one(spark, tmp_root):
    from tests.helpers import write_table
    # Made-up submissions into an empty customer table.
    write_table(spark, tmp_root, "ingreso_clientes", [
        dict(id_envio=5, enviado_en=dt.datetime(2024, 6, 2)), dict(id_envio=3, enviado_en=dt.datetime(2024, 6, 1))])
    got = {r.id_envio: r.nueva_clave for r in ingest.assign_customer_keys(spark, tmp_root).collect()}
    assert got == {3: 1, 5: 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assign_keys_matches_sql(spark, data_dir, compare, scale):
    root = f"{data_dir}/{scale}"
    compare(ingest.assign_customer_keys(spark, root), root, ingest.ASSIGN_KEYS_SQL)


@pytest.mark.parametrize("table", ["ingreso_clientes", "ingreso_empleados", "ingreso_citas", "ingreso_catalogo"])
def test_check_types_splits_every_submission_once(spark, data_dir, table):
    from tijera.plans import forms
    root = f"{data_dir}/odd"
    batch = read_table(spark, root, table)
    accepted, rejects = forms.check_types(batch, table)
    a = {r.id_envio for r in accepted.collect()}
    r = {x.id_envio for x in rejects.collect()}
    assert not (a & r)
    assert a | r == {x.id_envio for x in batch.select("id_envio").distinct().collect()}
    bad = {x.id_envio for x in forms.violations(batch, table).collect()}
    assert r == bad


@pytest.mark.parametrize("job,sql", [
    (ingest.ingest_customers, ingest.INGEST_CUSTOMERS_SQL),
    (ingest.ingest_employees, ingest.INGEST_EMPLOYEES_SQL),
    (ingest.ingest_appointments, ingest.INGEST_APPOINTMENTS_SQL),
    (ingest.ingest_services, ingest.INGEST_SERVICES_SQL),
    (ingest.ingest_products, ingest.INGEST_PRODUCTS_SQL),
    (ingest.ingest_salons, ingest.INGEST_SALONS_SQL),
], ids=["customers", "employees", "appointments", "services", "products", "salons"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_dir, compare, job, sql, scale):
    root = f"{data_dir}/{scale}"
    compare(job(spark, root), root, sql)


def test_new_keys_continue_after_the_largest(spark, tmp_root):
    from tests.helpers import write_table
    # Made-up target holding keys 1 and 9, and three made-up submissions.
    write_table(spark, tmp_root, "clientes", [dict(id_cliente=1), dict(id_cliente=9)])
    write_table(spark, tmp_root, "ingreso_clientes", [
        dict(id_envio=i, enviado_en=dt.datetime(2024, 6, 1, 9, 0, i)) for i in (3, 1, 2)])
    got = {r.id_envio: r.nueva_clave for r in ingest.assign_customer_keys(spark, tmp_root).collect()}
    assert got == {1: 10, 2: 11, 3: 12}
