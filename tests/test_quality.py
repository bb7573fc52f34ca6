import datetime as dt
import decimal
import unicodedata

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of, write_table
from tijera.plans import quality as q

SQL_CASES = [
    (q.customer_rut_audit, q.CUSTOMER_RUT_AUDIT_SQL),
    (q.employee_rut_audit, q.EMPLOYEE_RUT_AUDIT_SQL),
    (q.foreign_key_audit, q.FOREIGN_KEY_AUDIT_SQL),
    (q.operational_schema_check, q.OPERATIONAL_SCHEMA_CHECK_SQL),
    (q.deduplicate_appointments, q.DEDUPLICATE_APPOINTMENTS_SQL),
    (q.overlapping_bookings_by_employee, q.OVERLAPPING_BOOKINGS_BY_EMPLOYEE_SQL),
    (q.late_entered_appointments, q.LATE_ENTERED_APPOINTMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_dir, compare, job, sql, scale):
    root = f"{data_dir}/{scale}"
    compare(job(spark, root), root, sql)


def test_rut_statuses(spark, tmp_root):
    # Made-up customers whose numbers cover each status.
    base = dict(nombre_cliente="A", apellido_cliente="B", direccion_cliente="C", comuna_cliente="D",
                region_cliente="E", sexo="M", fecha_nacimiento=dt.date(1990, 1, 1))
    ruts = ["00000006-K", "00000006-10", "00000006-3", "6K", None, " 00000006-K"]
    write_table(spark, tmp_root, "clientes", [dict(base, id_cliente=i + 1, rut_cliente=r) for i, r in enumerate(ruts)])
    got = {r.id_cliente: (r.estado, r.rut_reparado) for r in q.customer_rut_audit(spark, tmp_root).collect()}
    assert got[1] == ("valid", "00000006-K")
    assert got[2] == ("ten_for_k", "00000006-K")
    assert got[3] == ("wrong_digit", "00000006-K")
    assert got[4] == ("malformed", None)
    assert got[5] == ("malformed", None)
    assert got[6] == ("malformed", None)


def _brute_pk(root):
    from tijera import schemas
    out = set()
    for t in schemas.OPERATIONAL:
        rows = pq.read_table(f"{root}/{t}.parquet").to_pylist()
        key = schemas.PRIMARY_KEYS[t]
        groups = {}
        for r in rows:
            groups.setdefault(tuple(r[k] for k in key), []).append(tuple(sorted(r.items())))
        for k, rs in groups.items():
            if len(rs) >= 2:
                out.add((t, k, len(rs), len(set(rs))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_primary_key_audit_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {(r.tabla, tuple(r.clave), r.filas, r.versiones) for r in q.primary_key_audit(spark, root).collect()}
    assert got == _brute_pk(root)
    assert any(t == "cita" for t, *_ in got)


def _fold(s):
    d = unicodedata.normalize("NFKD", s)
    return " ".join("".join(c for c in d if not unicodedata.combining(c)).lower().split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_municipality_variants_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    counts = {}
    for t, c in [("clientes", "comuna_cliente"), ("sede_pelu", "comuna_pelu"), ("empleados", "comuna_emple")]:
        for v in pq.read_table(f"{root}/{t}.parquet", columns=[c]).column(c).to_pylist():
            if v is not None:
                counts[v] = counts.get(v, 0) + 1
    forms = {}
    for v in counts:
        forms.setdefault(_fold(v), set()).add(v)
    expected = {(f, v, counts[v]) for f, vs in forms.items() if len(vs) >= 2 for v in vs}
    got = {(r.forma_normal, r.variante, r.filas) for r in q.municipality_name_variants(spark, root).collect()}
    assert got == expected and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_identities_brute_force(spark, data_dir, scale):
    import re
    root = f"{data_dir}/{scale}"
    rows = pq.read_table(f"{root}/clientes.parquet", columns=["id_cliente", "rut_cliente"]).to_pylist()
    groups = {}
    for r in rows:
        m = re.fullmatch(r"([0-9]{8})-([0-9]|K|10)", r["rut_cliente"] or "")
        if m:
            groups.setdefault(m.group(1), set()).add(r["id_cliente"])
    expected = {d: sorted(ids) for d, ids in groups.items() if len(ids) >= 2}
    got = {r.rut[:8]: (list(r.ids), r.n) for r in q.duplicate_customer_identities(spark, root).collect()}
    assert {d: v[0] for d, v in got.items()} == expected
    assert all(v[1] == len(v[0]) for v in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_brute_force(spark, data_dir, scale):
    import re
    root = f"{data_dir}/{scale}"
    rows = pq.read_table(f"{root}/clientes.parquet").to_pylist()
    parent = {r["id_cliente"]: r["id_cliente"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for r in rows:
        m = re.fullmatch(r"([0-9]{8})-([0-9]|K|10)", r["rut_cliente"] or "")
        if m:
            keys.setdefault(("r", m.group(1)), []).append(r["id_cliente"])
        if None not in (r["fecha_nacimiento"], r["nombre_cliente"], r["apellido_cliente"], r["comuna_cliente"]):
            k = ("p", r["fecha_nacimiento"], _fold(r["nombre_cliente"]), _fold(r["apellido_cliente"]),
                 _fold(r["comuna_cliente"]))
            keys.setdefault(k, []).append(r["id_cliente"])
    for ids in keys.values():
        for other in ids[1:]:
            union(ids[0], other)
    comp = {i: find(i) for i in parent}
    sizes = {}
    for g in comp.values():
        sizes[g] = sizes.get(g, 0) + 1
    expected = {(i, g, sizes[g]) for i, g in comp.items()}
    got = {(r.id_cliente, r.grupo, r.tamano) for r in q.customer_identity_clusters(spark, root).collect()}
    assert got == expected
    assert any(s > 1 for s in sizes.values())


def test_form_violations_planted(spark, tmp_root):
    # Made-up appointment submissions, each with one planted fault.
    ts = dt.datetime(2024, 6, 1, 10, 0, 0)
    good = dict(id_sede="1", id_emple="2", id_cliente="3", hora_inicio="09:00", hora_fin="9:30", fecha_cita="2024-06-01",
                total="4500")
    faults = [("fecha_cita", "2023-02-30"), ("fecha_cita", "2020"), ("hora_inicio", "25:00:00"), ("total", "abc"),
              ("hora_fin", "10:60:00"), ("total", ""), ("id_sede", None), ("hora_inicio", "9.15")]
    rows = [dict(good, id_envio=1, enviado_en=ts)] + [
        dict(good, id_envio=i + 2, enviado_en=ts, **{c: v}) for i, (c, v) in enumerate(faults)]
    rows.append(dict(rows[1]))  # a re-delivered copy
    write_table(spark, tmp_root, "ingreso_citas", rows)
    got = {(r.id_envio, r.columna, r.valor) for r in q.form_type_violations(spark, tmp_root).collect()}
    assert got == {(i + 2, c, v) for i, (c, v) in enumerate(faults)}


@pytest.mark.parametrize("job,sql", [
    (q.duplicate_customer_identities, q.DUPLICATE_CUSTOMER_IDENTITIES_SQL),
    (q.primary_key_audit, q.PRIMARY_KEY_AUDIT_SQL),
    (q.form_type_violations, q.FORM_TYPE_VIOLATIONS_SQL),
], ids=["duplicates", "primary_keys", "form_violations"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_audits_match_sql(spark, data_dir, compare, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert compare(job(spark, root), root, sql)


def test_schema_check_treats_missing_tables_as_empty(spark, tmp_root):
    # Made-up salons; every other table is missing from the folder.
    write_table(spark, tmp_root, "sede_pelu", [dict(id_sede=1, nombre_pelu="A", direccion_pelu=None, comuna_pelu="B")])
    got = {(r.tabla, r.columna): (r.requerida, r.filas, r.nulos) for r in q.operational_schema_check(spark, tmp_root).collect()}
    assert got[("sede_pelu", "direccion_pelu")] == (True, 1, 1)
    assert got[("sede_pelu", "region_pelu")] == (False, 1, 1)
    assert got[("cita", "id_cita")] == (True, 0, 0)
    assert got[("cita_detalle", "cantidad")] == (False, 0, 0)
    assert len(got) == sum(len(v) for v in [
        ["id_cliente", "nombre_cliente", "apellido_cliente", "direccion_cliente", "comuna_cliente", "region_cliente",
         "sexo", "fecha_nacimiento", "rut_cliente"], ["id_prod", "nombre_prod", "precio_prod"],
        ["id_sede", "nombre_pelu", "direccion_pelu", "comuna_pelu", "region_pelu"], ["id_serv", "tipo_serv", "precio_serv"],
        ["id_emple", "nombre_emple", "direccion_emplea", "comuna_emple", "region_emplea", "apellido_emple", "rut_emplea",
         "cargo", "sueldo", "id_sede"],
        ["id_cita", "id_sede", "id_emple", "id_cliente", "hora_inicio", "hora_fin", "fecha_cita", "total"],
        ["id_cita", "id_serv", "id_prod", "cantidad"]])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_variants_match_sql(spark, data_dir, compare, scale):
    root = f"{data_dir}/{scale}"
    assert compare(q.municipality_name_variants(spark, root), root, q.MUNICIPALITY_NAME_VARIANTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_sql(spark, data_dir, compare, scale):
    root = f"{data_dir}/{scale}"
    assert compare(q.customer_identity_clusters(spark, root), root, q.CUSTOMER_IDENTITY_CLUSTERS_SQL)


def test_one_orphan_per_foreign_key(spark, tmp_root):
    # Made-up tables: every parent has key 1; each child table names one missing parent.
    write_table(spark, tmp_root, "sede_pelu", [dict(id_sede=1, nombre_pelu="S", direccion_pelu="D", comuna_pelu="C")])
    write_table(spark, tmp_root, "servicio", [dict(id_serv=1, tipo_serv="T", precio_serv=decimal.Decimal(1))])
    write_table(spark, tmp_root, "producto", [dict(id_prod=1, precio_prod=decimal.Decimal(1))])
    write_table(spark, tmp_root, "clientes", [dict(id_cliente=1)])
    write_table(spark, tmp_root, "empleados", [dict(id_emple=1, id_sede=1), dict(id_emple=2, id_sede=91)])
    write_table(spark, tmp_root, "cita", [dict(id_cita=1, id_sede=1, id_emple=1, id_cliente=1),
                                          dict(id_cita=2, id_sede=92, id_emple=93, id_cliente=94)])
    write_table(spark, tmp_root, "cita_detalle", [dict(id_cita=1, id_serv=1, id_prod=1),
                                                  dict(id_cita=95, id_serv=96, id_prod=97),
                                                  dict(id_cita=95, id_serv=96, id_prod=97)])
    got = {(r.relacion, r.valor, r.filas) for r in q.foreign_key_audit(spark, tmp_root).collect()}
    assert got == {("empleados.id_sede", 91, 1), ("cita.id_sede", 92, 1), ("cita.id_emple", 93, 1),
                   ("cita.id_cliente", 94, 1), ("cita_detalle.id_cita", 95, 2), ("cita_detalle.id_serv", 96, 2),
                   ("cita_detalle.id_prod", 97, 2)}
