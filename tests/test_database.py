import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, write_table
from tijera import schemas
from tijera.plans import database
from tijera.sources.tables import read_table, table_path


@pytest.mark.parametrize("job,sql", [
    (database.seed_database_load, database.SEED_DATABASE_LOAD_SQL),
    (database.merge_duplicate_customers, database.MERGE_DUPLICATE_CUSTOMERS_SQL),
], ids=["seed", "merge"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, compare, job, sql, scale):
    assert compare(job(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql)


# Seed lines made up for the test, in an order that has children before their parents.
LINES = [
    "INSERT INTO cita (id_cita, id_sede, id_emple, id_cliente, hora_inicio, hora_fin, fecha_cita, total) VALUES (1, 7, 3, 5, '09:00:00', '10:00:00', '2024-01-02', 10);",
    "INSERT INTO empleados (id_emple, nombre_emple, direccion_emplea, comuna_emple, region_emplea, apellido_emple, rut_emplea, cargo, sueldo, id_sede) VALUES (3, 'a', 'b', 'c', 'd', 'e', 'f', 'g', 1, 7);",
    "INSERT INTO sede_pelu (id_sede, nombre_pelu, direccion_pelu, comuna_pelu, region_pelu) VALUES (7, 'a', 'b', 'c', NULL);",
    "INSERT INTO sede_pelu (id_sede, nombre_pelu, direccion_pelu, comuna_pelu, region_pelu) VALUES (7, 'other', 'b', 'c', NULL);",
    "INSERT INTO empleados (id_emple, nombre_emple, direccion_emplea, comuna_emple, region_emplea, apellido_emple, rut_emplea, cargo, sueldo, id_sede) VALUES (4, 'a', 'b', 'c', 'd', 'e', 'f', 'g', 1, 8);",
    "INSERT INTO cita (id_cita, id_sede, id_emple, id_cliente, hora_inicio, hora_fin, fecha_cita, total) VALUES (2, 7, 4, 5, '09:00:00', '10:00:00', '2024-01-02', 10);",
    "INSERT INTO cita_detalle (id_cita, id_serv, id_prod, cantidad) VALUES (2, 1, 1, 1);",
    "INSERT INTO producto (id_prod, nombre_prod, precio_prod) VALUES (1, 'again', 9);",
    "INSERT INTO producto (id_prod) VALUES (2);",
    "-- nothing",
]
VERDICTS = ["cargada", "cargada", "cargada", "clave_repetida", "clave_foranea", "clave_foranea", "clave_foranea", "clave_repetida", "mal_formada"]


def test_lines_load_once_and_under_their_parents(spark, tmp_root):
    write_table(spark, tmp_root, "volcado_sql", [(i, "made_up.sql", t) for i, t in enumerate(LINES)])
    write_table(spark, tmp_root, "clientes", [(5, "a", "b", "c", "d", "e", "F", dt.date(1990, 1, 1), "1-9")])
    write_table(spark, tmp_root, "producto", [(1, "first", Decimal(2))])
    write_table(spark, tmp_root, "servicio", [(1, "cut", Decimal(2))])
    before = {t: read_table(spark, tmp_root, t).count() for t in schemas.OPERATIONAL}
    found = database.load_seed_lines(spark, tmp_root, tmp_root)
    assert [r.estado for r in found.orderBy("id_linea").collect()] == VERDICTS
    loaded = {r.tabla: r["count"] for r in found.where("estado = 'cargada'").groupBy("tabla").count().collect()}
    after = {t: read_table(spark, tmp_root, t).count() for t in schemas.OPERATIONAL}
    assert after == {t: n + loaded.get(t, 0) for t, n in before.items()}
    assert read_table(spark, tmp_root, "sede_pelu").first().nombre_pelu == "a"
    assert read_table(spark, tmp_root, "producto").first().nombre_prod == "first"
    again = database.load_seed_lines(spark, tmp_root, tmp_root)
    assert again.where("estado = 'cargada'").count() == 0
    assert after == {t: read_table(spark, tmp_root, t).count() for t in schemas.OPERATIONAL}
    quarantine = spark.read.parquet(f"{tmp_root}/cuarentena_volcado.parquet")
    assert quarantine.where("id_linea = 4 and estado = 'clave_foranea' and archivo = 'made_up.sql'").count() == 2


def test_merged_customers_keep_every_appointment(spark, sf001, tmp_root):
    people = database.merge_customers(spark, sf001, tmp_root)
    cita = read_table(spark, sf001, "cita").dropDuplicates(["id_cita"])
    merged = read_table(spark, tmp_root, "cita")
    assert people.agg(F.sum("registros")).first()[0] == read_table(spark, sf001, "clientes").count() > people.count()
    assert rows_of(merged.drop("id_cliente")) == rows_of(cita.drop("id_cliente"))
    kept = spark.read.parquet(table_path(tmp_root, "clientes_fusionados"))
    assert rows_of(cita.join(kept, "id_cliente").select("id_cita", "id_cliente_final")) == rows_of(merged.select("id_cita", "id_cliente"))
    again = database.merge_duplicate_customers(spark, tmp_root)
    assert rows_of(again.drop("registros")) == rows_of(people.drop("registros")) and again.where("registros > 1").count() == 0
