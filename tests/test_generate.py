import collections
import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tijera import schemas
from tijera.functions import rut
from tijera.plans import generate as g
from tijera.sources.tables import read_table


def _valid(col):
    status, _ = rut.audit(F.col(col))
    return status


def test_customers(spark):
    df = g.generate_customers(spark, 3000, seed=7)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.CLIENTES]
    rows = df.collect()
    assert [r.id_cliente for r in sorted(rows, key=lambda r: r.id_cliente)] == list(range(1, 3001))
    assert all(v is not None for r in rows for v in r)
    assert {r.nombre_cliente for r in rows} == set(g.FIRST_NAMES)
    assert {r.apellido_cliente for r in rows} == set(g.SURNAMES)
    assert {r.direccion_cliente for r in rows} == set(g.CUSTOMER_ADDRESSES)
    assert {r.sexo for r in rows} == {"M", "F"}
    assert all(r.comuna_cliente in g.GEOGRAPHY[r.region_cliente] for r in rows)
    assert len({r.comuna_cliente for r in rows}) == 34
    assert all(dt.date(1950, 1, 1) <= r.fecha_nacimiento <= dt.date(2005, 12, 30) for r in rows)
    assert df.select(_valid("rut_cliente").alias("s")).distinct().collect()[0].s == "valid"
    assert df.select(_valid("rut_cliente").alias("s")).distinct().count() == 1
    sexes = collections.Counter(r.sexo for r in rows)
    assert abs(sexes["M"] - 1500) < 200


def test_same_rows_however_split(spark):
    a = rows_of(g.generate_customers(spark, 500, seed=3))
    b = rows_of(g.generate_customers(spark, 500, seed=3).repartition(5))
    c = rows_of(g.generate_customers(spark, 500, seed=4))
    assert a == b and a != c


def test_employees_salons_services_products(spark):
    e = g.generate_employees(spark, 400, salons=30, seed=1).collect()
    assert all(1 <= r.id_sede <= 30 and 400000 <= r.sueldo <= 1500000 and r.sueldo == int(r.sueldo) for r in e)
    assert {r.cargo for r in e} == set(g.JOB_TITLES) and {r.direccion_emplea for r in e} == set(g.EMPLOYEE_ADDRESSES)
    assert g.generate_employees(spark, 400).select(_valid("rut_emplea").alias("s")).distinct().count() == 1
    s = g.generate_salons(spark, 300).collect()
    assert all(r.comuna_pelu in g.GEOGRAPHY[r.region_pelu] for r in s)
    assert {r.nombre_pelu for r in s} == set(g.SALON_NAMES)
    sv = sorted(g.generate_services(spark, 25).collect(), key=lambda r: r.id_serv)
    assert [r.tipo_serv for r in sv] == g.SERVICE_NAMES + g.SERVICE_NAMES[:5]
    assert sv[0].tipo_serv == "Corte de pelo hombre" and sv[2].tipo_serv == "Perfilado de barba"
    assert all(5000 <= r.precio_serv <= 100000 for r in sv)
    p = g.generate_products(spark, 2000).collect()
    assert {r.nombre_prod for r in p} == set(g.PRODUCT_NAMES)
    assert {int(r.precio_prod) for r in p} == set(g.PRODUCT_PRICES) and len(set(g.PRODUCT_PRICES)) == 13


def test_appointments(spark):
    df = g.generate_appointments(spark, salons=7, per_salon=300, employees=9, customers=11, seed=2)
    rows = df.collect()
    assert len(rows) == 2100
    for r in rows:
        assert r.id_sede == (r.id_cita - 1) // 300 + 1
        assert 1 <= r.id_emple <= 9 and 1 <= r.id_cliente <= 11
        assert r.hora_inicio in range(32400, 32400 + 32 * 900, 900)
        assert r.hora_fin == min(61200, r.hora_inicio + 60 * ((r.hora_fin - r.hora_inicio) // 60))
        assert (r.hora_fin - r.hora_inicio) // 60 in g.DURATIONS or r.hora_fin == 61200
        assert dt.date(2019, 1, 1) <= r.fecha_cita <= dt.date(2024, 6, 30)
        assert 5000 <= r.total <= 100000
    assert len({r.hora_inicio for r in rows}) == 32


def test_line_items(spark, sf01):
    cita = read_table(spark, sf01, "cita")
    items = g.generate_line_items(spark, sf01, services=4, products=3, seed=5)
    rows = items.collect()
    keys = [(r.id_cita, r.id_serv, r.id_prod) for r in rows]
    assert len(keys) == len(set(keys))
    per = collections.Counter(r.id_cita for r in rows)
    appts = {r.id_cita for r in cita.select("id_cita").distinct().collect()}
    assert set(per) == appts
    assert set(per.values()) == {1, 2, 3}
    assert all(1 <= r.id_serv <= 4 and 1 <= r.id_prod <= 3 and 1 <= r.cantidad <= 5 for r in rows)
    spread = collections.Counter(per.values())
    assert min(spread.values()) > 0.25 * len(per)


def test_generated_tables_pass_audits_and_feed_every_report(spark, tmp_root):
    from tijera.plans import quality, reports

    tables = {
        "clientes": g.generate_customers(spark, 700, seed=1),
        "empleados": g.generate_employees(spark, 200, salons=50, seed=2),
        "sede_pelu": g.generate_salons(spark, 50, seed=3),
        "servicio": g.generate_services(spark, 20, seed=4),
        "producto": g.generate_products(spark, 100, seed=5),
        "cita": g.generate_appointments(spark, 50, 300, 200, 700, seed=6),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_root}/{name}.parquet")
    g.generate_line_items(spark, tmp_root, 20, 50, seed=7).write.parquet(f"{tmp_root}/cita_detalle.parquet")
    assert quality.foreign_key_audit(spark, tmp_root).count() == 0
    assert quality.primary_key_audit(spark, tmp_root).count() == 0
    nulls = quality.operational_schema_check(spark, tmp_root).where("requerida AND nulos > 0").count()
    assert nulls == 0
    assert {r.estado for r in quality.customer_rut_audit(spark, tmp_root).collect()} == {"valid"}
    assert {r.estado for r in quality.employee_rut_audit(spark, tmp_root).collect()} == {"valid"}
    for name in reports.STANDING_REPORTS:
        assert reports.standing_report(spark, tmp_root, name).count() > 0, name
