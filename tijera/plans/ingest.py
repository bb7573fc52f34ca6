"""Bulk ingestion of form submissions into the operational tables.

Each job validates a batch of text submissions with the rules of
:mod:`tijera.plans.forms`, checks references against existing rows where the table has
them, numbers the accepted rows consecutively after the target's largest key (in
order of submission time, then submission number), appends them to the target table and
returns one verdict row per submission. Rejected rows take no key, unlike a database
sequence, so accepted keys have no gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera import schemas
from tijera.operators.joins import small
from tijera.operators.keys import assign_keys, next_key
from tijera.plans import forms
from tijera.sources.tables import append_table, read_table, scratch_root

ORDER = ("enviado_en", "id_envio")


def _flag_known(df: DataFrame, typed_col: Column, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean `flag`: the typed id names a row of `parent`."""
    keys = parent.select(F.col(parent_key).alias(f"_k_{flag}")).where(F.col(f"_k_{flag}").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = df.join(small(keys), typed_col == F.col(f"_k_{flag}"), "left").drop(f"_k_{flag}")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _number_and_append(
    accepted: DataFrame, existing: DataFrame, key: str, target_root: str, table: str, typed_cols: dict[str, Column]
) -> DataFrame:
    keyed = assign_keys(accepted, ORDER, next_key(existing, key=key), key)
    rows = keyed.select(F.col(key), *[c.alias(n) for n, c in typed_cols.items()])
    append_table(rows, target_root, table)
    return keyed


# ---------------------------------------------------------------- customers


def ingest_customers_into(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    rules = forms.RULES["ingreso_clientes"]
    subs = forms.distinct_submissions(read_table(spark, root, "ingreso_clientes"))
    subs = subs.withColumn("columnas_error", forms.error_columns(rules))
    accepted = subs.where(F.size("columnas_error") == 0)
    typed = {c: forms.typed(F.col(c), k) for c, k in rules}
    keyed = _number_and_append(accepted, read_table(spark, root, "clientes"), "id_cliente", target_root, "clientes", typed)
    verdict = subs.select("id_envio", "columnas_error").join(keyed.select("id_envio", "id_cliente"), "id_envio", "left")
    return verdict.select("id_envio", "id_cliente", "columnas_error")


def ingest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Validate customer submissions, key the accepted ones and append them to clientes."""
    return ingest_customers_into(spark, root, scratch_root(spark, "ingest"))


# ---------------------------------------------------------------- employees


def ingest_employees_into(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    rules = forms.RULES["ingreso_empleados"]
    sede = read_table(spark, root, "sede_pelu")
    subs = forms.distinct_submissions(read_table(spark, root, "ingreso_empleados"))
    blank = F.col("id_sede").isNull() | (F.col("id_sede") == "")
    subs = _flag_known(subs, forms.typed(F.col("id_sede"), forms.ID), sede, "id_sede", "_sede_ok")
    highest = sede.agg(F.max("id_sede")).first()[0]
    checks = [
        (c, forms.fails(F.col(c), k) if c != "id_sede" else ~(blank | F.col("_sede_ok")))
        for c, k in rules
    ]
    subs = subs.withColumn("columnas_error", F.array_compact(F.array(*[F.when(bad, F.lit(c)) for c, bad in checks])))
    subs = subs.withColumn(
        "_id_sede", F.when(blank, F.lit(highest).cast("bigint")).otherwise(forms.typed(F.col("id_sede"), forms.ID))
    )
    accepted = subs.where(F.size("columnas_error") == 0)
    typed = {c: forms.typed(F.col(c), k) for c, k in rules if c != "id_sede"}
    typed["id_sede"] = F.col("_id_sede")
    keyed = _number_and_append(accepted, read_table(spark, root, "empleados"), "id_emple", target_root, "empleados", typed)
    verdict = subs.select("id_envio", "columnas_error").join(
        keyed.select("id_envio", "id_emple", F.col("_id_sede").alias("id_sede")), "id_envio", "left"
    )
    return verdict.select("id_envio", "id_emple", "id_sede", "columnas_error")


def ingest_employees(spark: SparkSession, root: str) -> DataFrame:
    """Validate staff submissions, fill a missing salon with the highest salon id, key and append."""
    return ingest_employees_into(spark, root, scratch_root(spark, "ingest"))


# ---------------------------------------------------------------- appointments

_APPOINTMENT_PARENTS = (
    ("id_sede", "sede_pelu"),
    ("id_emple", "empleados"),
    ("id_cliente", "clientes"),
)


def judge_appointments(subs: DataFrame, sede: DataFrame, empleados: DataFrame, clientes: DataFrame) -> DataFrame:
    """Add columnas_error (form order) to appointment submissions, checking references too."""
    rules = forms.RULES["ingreso_citas"]
    parents = {"sede_pelu": sede, "empleados": empleados, "clientes": clientes}
    for col, parent in _APPOINTMENT_PARENTS:
        subs = _flag_known(subs, forms.typed(F.col(col), forms.ID), parents[parent], col, f"_{col}_ok")
    flags = []
    for c, k in rules:
        bad = forms.fails(F.col(c), k)
        if c in dict(_APPOINTMENT_PARENTS):
            bad = bad | ~F.col(f"_{c}_ok")
        flags.append(F.when(bad, F.lit(c)))
    return subs.withColumn("columnas_error", F.array_compact(F.array(*flags)))


def appointment_values() -> dict[str, Column]:
    return {c: forms.typed(F.col(c), k) for c, k in forms.RULES["ingreso_citas"]}


def ingest_appointments_into(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    subs = forms.distinct_submissions(read_table(spark, root, "ingreso_citas"))
    subs = judge_appointments(
        subs, read_table(spark, root, "sede_pelu"), read_table(spark, root, "empleados"), read_table(spark, root, "clientes")
    )
    accepted = subs.where(F.size("columnas_error") == 0)
    keyed = _number_and_append(accepted, read_table(spark, root, "cita"), "id_cita", target_root, "cita", appointment_values())
    typed = keyed.select("id_envio", "id_cita", *[c.alias(n) for n, c in appointment_values().items()
                                                   if n in ("hora_inicio", "hora_fin", "fecha_cita", "total")])
    verdict = subs.select("id_envio", "columnas_error").join(typed, "id_envio", "left")
    return verdict.select("id_envio", "id_cita", "hora_inicio", "hora_fin", "fecha_cita", "total", "columnas_error")


def ingest_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Validate appointment submissions against types and existing rows, key and append."""
    return ingest_appointments_into(spark, root, scratch_root(spark, "ingest"))


# ---------------------------------------------------------------- catalogue forms

_CATALOGUE_TARGETS = {
    "servicio": ("servicio", "id_serv"),
    "producto": ("producto", "id_prod"),
    "sede": ("sede_pelu", "id_sede"),
}


def ingest_catalogue_into(spark: SparkSession, root: str, target_root: str, form: str) -> DataFrame:
    table, key = _CATALOGUE_TARGETS[form]
    rules = forms.CATALOGUE[form]
    subs = read_table(spark, root, "ingreso_catalogo").where(F.col("formulario") == F.lit(form))
    subs = forms.distinct_submissions(subs)
    subs = subs.withColumn(
        "columnas_error", forms.error_columns([(c, k) for c, k, _ in rules], [t for _, _, t in rules])
    )
    accepted = subs.where(F.size("columnas_error") == 0)
    typed = {t: forms.typed(F.col(c), k) for c, k, t in rules}
    for f in schemas.SCHEMAS[table].fields:
        if f.name != key and f.name not in typed:
            typed[f.name] = F.lit(None).cast(f.dataType)
    keyed = _number_and_append(accepted, read_table(spark, root, table), key, target_root, table, typed)
    verdict = subs.select("id_envio", "columnas_error").join(keyed.select("id_envio", key), "id_envio", "left")
    return verdict.select("id_envio", key, "columnas_error")


def ingest_services(spark: SparkSession, root: str) -> DataFrame:
    """Validate service catalogue submissions, key and append them to servicio."""
    return ingest_catalogue_into(spark, root, scratch_root(spark, "ingest"), "servicio")


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    """Validate product catalogue submissions, key and append them to producto."""
    return ingest_catalogue_into(spark, root, scratch_root(spark, "ingest"), "producto")


def ingest_salons(spark: SparkSession, root: str) -> DataFrame:
    """Validate new-salon submissions, key and append them to sede_pelu."""
    return ingest_catalogue_into(spark, root, scratch_root(spark, "ingest"), "sede")


# ---------------------------------------------------------------- keys alone


def assign_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """New customer keys for every distinct submission, valid or not, after clientes' largest key."""
    subs = forms.distinct_submissions(read_table(spark, root, "ingreso_clientes")).select(*ORDER)
    keyed = assign_keys(subs, ORDER, next_key(read_table(spark, root, "clientes"), key="id_cliente"), "nueva_clave")
    return keyed.select("id_envio", "nueva_clave")


ASSIGN_KEYS_SQL = """SELECT id_envio,
       CAST((SELECT coalesce(max(id_cliente), 0) FROM clientes) + row_number() OVER (ORDER BY enviado_en, id_envio)
            AS BIGINT) AS nueva_clave
FROM (SELECT DISTINCT id_envio, enviado_en FROM ingreso_clientes)"""


# ---------------------------------------------------------------- cross-check SQL


def _verdict_sql(table: str, checks: list[tuple[str, str]], target: str, key: str, extra: str = "") -> str:
    """DuckDB SQL: failing columns in order, and consecutive keys for the accepted rows."""
    flags = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"""WITH s AS (SELECT DISTINCT * FROM {table}{extra}),
j AS (SELECT *, list_filter([{flags}], lambda x: x IS NOT NULL) AS columnas_error FROM s),
k AS (SELECT id_envio, (SELECT coalesce(max({key}), 0) FROM {target})
                       + row_number() OVER (ORDER BY enviado_en, id_envio) AS {key}
      FROM j WHERE len(columnas_error) = 0)
SELECT j.id_envio, CAST(k.{key} AS BIGINT) AS {key}, j.columnas_error FROM j LEFT JOIN k USING (id_envio)"""


def _rule_sql(column: str, kind: str) -> str:
    return forms.fails_sql(column, kind)


INGEST_CUSTOMERS_SQL = _verdict_sql(
    "ingreso_clientes", [(c, _rule_sql(c, k)) for c, k in forms.RULES["ingreso_clientes"]], "clientes", "id_cliente"
)

INGEST_SERVICES_SQL = _verdict_sql(
    "ingreso_catalogo", [(t, _rule_sql(c, k)) for c, k, t in forms.CATALOGUE["servicio"]], "servicio", "id_serv",
    " WHERE formulario = 'servicio'",
)
INGEST_PRODUCTS_SQL = _verdict_sql(
    "ingreso_catalogo", [(t, _rule_sql(c, k)) for c, k, t in forms.CATALOGUE["producto"]], "producto", "id_prod",
    " WHERE formulario = 'producto'",
)
INGEST_SALONS_SQL = _verdict_sql(
    "ingreso_catalogo", [(t, _rule_sql(c, k)) for c, k, t in forms.CATALOGUE["sede"]], "sede_pelu", "id_sede",
    " WHERE formulario = 'sede'",
)


def _known(column: str, parent: str, parent_key: str) -> str:
    return (f"(NOT regexp_full_match(coalesce({column}, ''), '[0-9]+') "
            f"OR TRY_CAST({column} AS BIGINT) NOT IN (SELECT {parent_key} FROM {parent}))")


_APPOINTMENT_CHECKS = [
    (c, _rule_sql(c, k) + (f" OR {_known(c, p, c)}" if p else ""))
    for (c, k), p in zip(forms.RULES["ingreso_citas"], ["sede_pelu", "empleados", "clientes", None, None, None, None])
]

_TIME_SQL = ("CASE WHEN length({c}) <= 5 THEN CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + "
             "CAST(split_part({c}, ':', 2) AS INTEGER) * 60 ELSE CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + "
             "CAST(split_part({c}, ':', 2) AS INTEGER) * 60 + CAST(split_part({c}, ':', 3) AS INTEGER) END")

INGEST_APPOINTMENTS_SQL = f"""WITH v AS ({_verdict_sql("ingreso_citas", _APPOINTMENT_CHECKS, "cita", "id_cita")}),
s AS (SELECT DISTINCT * FROM ingreso_citas)
SELECT v.id_envio, v.id_cita,
       CASE WHEN v.id_cita IS NOT NULL THEN CAST({_TIME_SQL.format(c="s.hora_inicio")} AS INTEGER) END AS hora_inicio,
       CASE WHEN v.id_cita IS NOT NULL THEN CAST({_TIME_SQL.format(c="s.hora_fin")} AS INTEGER) END AS hora_fin,
       CASE WHEN v.id_cita IS NOT NULL THEN CAST(s.fecha_cita AS DATE) END AS fecha_cita,
       CASE WHEN v.id_cita IS NOT NULL THEN CAST(s.total AS DECIMAL(19,2)) END AS total,
       v.columnas_error
FROM v JOIN s USING (id_envio)"""

_EMPLOYEE_CHECKS = [
    (c, _rule_sql(c, k) if c != "id_sede" else
     f"(coalesce(id_sede, '') <> '' AND {_known('id_sede', 'sede_pelu', 'id_sede')})")
    for c, k in forms.RULES["ingreso_empleados"]
]

INGEST_EMPLOYEES_SQL = f"""WITH v AS ({_verdict_sql("ingreso_empleados", _EMPLOYEE_CHECKS, "empleados", "id_emple")}),
s AS (SELECT DISTINCT * FROM ingreso_empleados)
SELECT v.id_envio, v.id_emple,
       CASE WHEN v.id_emple IS NOT NULL THEN
            CASE WHEN coalesce(s.id_sede, '') = '' THEN (SELECT max(id_sede) FROM sede_pelu)
                 ELSE CAST(s.id_sede AS BIGINT) END END AS id_sede,
       v.columnas_error
FROM v JOIN s USING (id_envio)"""
