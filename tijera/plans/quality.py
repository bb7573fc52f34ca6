"""Integrity audits of the operational tables and form submissions.

Constraints that the original database enforced row by row (types, primary and foreign
keys) are re-aimed as table-wide audits that report every violation as data. Identity
numbers, duplicate people and municipality spellings get audits of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tijera import schemas
from tijera.functions import rut
from tijera.functions.text import fold
from tijera.operators.components import min_label_components
from tijera.operators.joins import drop_known, small
from tijera.operators.placement import placed, tasks_for
from tijera.operators.scans import max_of_earlier
from tijera.plans import forms
from tijera.plans.visits import APPOINTMENT_COLUMNS, distinct_appointments
from tijera.sources.tables import read_table, scratch_root


# ---------------------------------------------------------------- identity numbers


def _rut_audit(df: DataFrame, key: str, column: str) -> DataFrame:
    status, repaired = rut.audit(F.col(column))
    return df.select(key, column, status.alias("estado"), repaired.alias("rut_reparado"))


def customer_rut_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's identity number checked, classified and repaired."""
    return _rut_audit(read_table(spark, root, "clientes"), "id_cliente", "rut_cliente")


def employee_rut_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every employee's identity number checked, classified and repaired."""
    return _rut_audit(read_table(spark, root, "empleados"), "id_emple", "rut_emplea")


def _rut_sql(table: str, key: str, column: str) -> str:
    digits = f"regexp_extract({column}, '^([0-9]{{8}})-([0-9]|K|10)$', 1)"
    terms = " + ".join(f"CAST(substr({digits}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(rut.WEIGHTS))
    return f"""WITH a AS (
  SELECT {key}, {column}, regexp_full_match(coalesce({column}, ''), '([0-9]{{8}})-([0-9]|K|10)') AS ok,
         {digits} AS d, regexp_extract({column}, '^([0-9]{{8}})-([0-9]|K|10)$', 2) AS g
  FROM {table}),
b AS (SELECT *, CASE WHEN ok THEN ({terms}) % 11 END AS r FROM a),
c AS (SELECT *, CASE WHEN r = 0 THEN '0' WHEN r = 1 THEN 'K' ELSE CAST(11 - r AS VARCHAR) END AS dv FROM b)
SELECT {key}, {column},
       CASE WHEN NOT ok THEN 'malformed' WHEN g = dv THEN 'valid' WHEN g = '10' AND dv = 'K' THEN 'ten_for_k'
            ELSE 'wrong_digit' END AS estado,
       CASE WHEN ok THEN d || '-' || dv END AS rut_reparado
FROM c"""


CUSTOMER_RUT_AUDIT_SQL = _rut_sql("clientes", "id_cliente", "rut_cliente")
EMPLOYEE_RUT_AUDIT_SQL = _rut_sql("empleados", "id_emple", "rut_emplea")


def duplicate_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """People registered as several customers, found by the digits of their identity number."""
    c = read_table(spark, root, "clientes").select("id_cliente", rut.body(F.col("rut_cliente")).alias("d"))
    groups = c.where(F.col("d").isNotNull()).groupBy("d").agg(
        F.array_sort(F.collect_set("id_cliente")).alias("ids")
    ).where(F.size("ids") >= 2)
    return groups.select(rut.with_check(F.col("d")).alias("rut"), "ids", F.size("ids").cast("bigint").alias("n"))


DUPLICATE_CUSTOMER_IDENTITIES_SQL = f"""WITH a AS (
  SELECT id_cliente, regexp_extract(rut_cliente, '^([0-9]{{8}})-([0-9]|K|10)$', 1) AS d FROM clientes
  WHERE regexp_full_match(coalesce(rut_cliente, ''), '([0-9]{{8}})-([0-9]|K|10)')),
g AS (SELECT d, list(DISTINCT id_cliente ORDER BY id_cliente) AS ids FROM a GROUP BY d HAVING count(DISTINCT id_cliente) >= 2),
r AS (SELECT *, ({" + ".join(f"CAST(substr(d, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(rut.WEIGHTS))}) % 11 AS m FROM g)
SELECT d || '-' || CASE WHEN m = 0 THEN '0' WHEN m = 1 THEN 'K' ELSE CAST(11 - m AS VARCHAR) END AS rut,
       ids, CAST(len(ids) AS BIGINT) AS n
FROM r"""


# ---------------------------------------------------------------- keys


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, with the number of distinct versions.

    Rows per key are counted first (only the key columns are shuffled, combined map-side);
    full rows are then grouped only for the keys that repeat, which are a small share.
    """
    parts = []
    for table in schemas.OPERATIONAL:
        df = read_table(spark, root, table)
        key = list(schemas.PRIMARY_KEYS[table])
        repeated = df.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("filas")).where(F.col("filas") >= 2)
        rows = df.join(small(repeated.select(*key)), key, "left_semi")
        versions = rows.distinct().groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("versiones"))
        per_key = repeated.join(versions, key)
        parts.append(per_key.select(
            F.lit(table).alias("tabla"), F.array(*[F.col(k).cast("bigint") for k in key]).alias("clave"),
            "filas", "versiones",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tabla, [{', '.join(f'CAST({k} AS BIGINT)' for k in schemas.PRIMARY_KEYS[t])}] AS clave,
       CAST(sum(n) AS BIGINT) AS filas, CAST(count(*) AS BIGINT) AS versiones
FROM (SELECT {', '.join(schemas.columns(t))}, count(*) AS n FROM {t} GROUP BY ALL) v
GROUP BY {', '.join(schemas.PRIMARY_KEYS[t])} HAVING sum(n) >= 2"""
    for t in schemas.OPERATIONAL
)


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Child values that name no parent row, for all seven foreign keys."""
    parts = []
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        rows = read_table(spark, root, child).select(col).where(F.col(col).isNotNull())
        if parent == "cita":
            # Only a few line items share an appointment, so counting them before the shuffle would save nothing.
            rows = placed(rows, col, tasks=tasks_for(read_table(spark, root, parent), rows))
        values = rows.groupBy(col).agg(F.count(F.lit(1)).alias("filas"))
        orphans = drop_known(values, read_table(spark, root, parent), col, pcol)
        parts.append(orphans.select(
            F.lit(f"{child}.{col}").alias("relacion"), F.col(col).cast("bigint").alias("valor"), "filas"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{k}' AS relacion, CAST({k} AS BIGINT) AS valor, CAST(count(*) AS BIGINT) AS filas
FROM {c} WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {k}"""
    for c, k, p, pk in schemas.FOREIGN_KEYS
)


def operational_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls per column of the seven operational tables, read with declared schemas."""
    parts = []
    for table in schemas.OPERATIONAL:
        df = read_table(spark, root, table)
        required = set(schemas.required_columns(table))
        counts = df.agg(
            F.count(F.lit(1)).alias("_filas"),
            *[F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in df.columns],
        )
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("columna"), F.lit(c in required).alias("requerida"),
                     F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("nulos"))
            for c in df.columns
        ])).alias("x")
        parts.append(counts.select(F.lit(table).alias("tabla"), F.col("_filas").cast("bigint").alias("filas"), cells)
                     .select("tabla", "x.columna", "x.requerida", "filas", "x.nulos"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OPERATIONAL_SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tabla, '{c}' AS columna, {str(c in schemas.required_columns(t)).upper()} AS requerida,
       CAST(count(*) AS BIGINT) AS filas, CAST(count(*) - count({c}) AS BIGINT) AS nulos FROM {t}"""
    for t in schemas.OPERATIONAL for c in schemas.columns(t)
)


# ---------------------------------------------------------------- forms


def form_type_violations(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Every missing or mistyped value in the four form tables, written as a quarantine table."""
    parts = [forms.violations(read_table(spark, root, t), t) for t in forms.FORM_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    target = f"{quarantine_root or scratch_root(spark, 'quarantine')}/violaciones_formularios.parquet"
    out.write.parquet(target)
    return spark.read.parquet(target)


def _form_violations_sql() -> str:
    parts = []
    for table, rules in forms.RULES.items():
        for c, k in rules:
            parts.append(f"SELECT '{table}' AS tabla, id_envio, '{c}' AS columna, {c} AS valor "
                         f"FROM (SELECT DISTINCT * FROM {table}) WHERE {forms.fails_sql(c, k)}")
    for form, rules in forms.CATALOGUE.items():
        for c, k, _ in rules:
            if k != forms.OPTIONAL_TEXT:
                parts.append(f"SELECT 'ingreso_catalogo' AS tabla, id_envio, '{c}' AS columna, {c} AS valor "
                             f"FROM (SELECT DISTINCT * FROM ingreso_catalogo) WHERE formulario = '{form}' AND {forms.fails_sql(c, k)}")
    return "\nUNION ALL\n".join(parts)


FORM_TYPE_VIOLATIONS_SQL = _form_violations_sql()


# ---------------------------------------------------------------- appointments


def deduplicate_appointments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One row per id_cita with the number of delivered copies, written as a table."""
    cita = read_table(spark, root, "cita")
    out = cita.groupBy("id_cita").agg(
        *[F.first(c).alias(c) for c in APPOINTMENT_COLUMNS[1:]], F.count(F.lit(1)).alias("copias")
    )
    target = f"{out_root or scratch_root(spark, 'dedup')}/cita_unica.parquet"
    out.write.parquet(target)
    return spark.read.parquet(target).select(*APPOINTMENT_COLUMNS, "copias")


DEDUPLICATE_APPOINTMENTS_SQL = """SELECT id_cita, id_sede, id_emple, id_cliente, hora_inicio, hora_fin, fecha_cita, total,
       CAST(count(*) AS BIGINT) AS copias
FROM cita GROUP BY ALL"""

BUCKET_SECONDS = 3600


def overlapping_bookings_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of the same employee's appointments on one day whose times overlap.

    A bucketed interval join: each appointment a is matched only with appointments b
    that start inside the hours a covers, and the pair is kept when b starts
    after a (in start, id order) and before a ends. Every overlapping pair has exactly
    one such ordering, so each appears once, and non-overlapping pairs are never formed.
    """
    a = distinct_appointments(
        read_table(spark, root, "cita").select("id_cita", "id_emple", "fecha_cita", "hora_inicio", "hora_fin"),
        F.col("hora_fin") > F.col("hora_inicio"),
    )
    first = a.select(
        "id_emple", "fecha_cita", F.col("id_cita").alias("ia"), F.col("hora_inicio").alias("sa"),
        F.col("hora_fin").alias("ea"),
        F.explode(F.sequence(
            F.floor(F.col("hora_inicio") / BUCKET_SECONDS), F.floor((F.col("hora_fin") - 1) / BUCKET_SECONDS)
        )).alias("b"),
    )
    second = a.select(
        "id_emple", "fecha_cita", F.col("id_cita").alias("ib"), F.col("hora_inicio").alias("sb"),
        F.floor(F.col("hora_inicio") / BUCKET_SECONDS).alias("b"),
    )
    pairs = first.join(second, ["id_emple", "fecha_cita", "b"]).where(
        ((F.col("sa") < F.col("sb")) | ((F.col("sa") == F.col("sb")) & (F.col("ia") < F.col("ib"))))
        & (F.col("sb") < F.col("ea"))
    )
    return pairs.select(
        "id_emple", "fecha_cita", F.least("ia", "ib").alias("id_cita_a"), F.greatest("ia", "ib").alias("id_cita_b")
    )


OVERLAPPING_BOOKINGS_BY_EMPLOYEE_SQL = """WITH a AS (SELECT DISTINCT id_cita, id_emple, fecha_cita, hora_inicio, hora_fin FROM cita
           WHERE hora_fin > hora_inicio)
SELECT x.id_emple, x.fecha_cita, x.id_cita AS id_cita_a, y.id_cita AS id_cita_b
FROM a x JOIN a y ON x.id_emple = y.id_emple AND x.fecha_cita = y.fecha_cita AND x.id_cita < y.id_cita
 AND x.hora_inicio < y.hora_fin AND y.hora_inicio < x.hora_fin"""


def late_entered_appointments(spark: SparkSession, root: str, dias: int = 30) -> DataFrame:
    """Appointments dated more than `dias` days before a salon's earlier-keyed appointments."""
    cita = read_table(spark, root, "cita")
    a = distinct_appointments(cita.select("id_cita", "id_sede", "fecha_cita"))
    a = a.withColumn("_day", F.datediff("fecha_cita", F.lit("1970-01-01").cast("date")))
    scanned = max_of_earlier(a, "id_sede", "id_cita", "_day", "_prev", sample=cita.select("id_cita"))
    out = scanned.where(F.col("_prev").isNotNull() & (F.col("_prev") - F.col("_day") > int(dias)))
    return out.select(
        "id_cita", "id_sede", "fecha_cita",
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("_prev")).alias("fecha_max_previa"),
        (F.col("_prev") - F.col("_day")).cast("int").alias("dias_atraso"),
    )


LATE_ENTERED_APPOINTMENTS_SQL = """WITH a AS (SELECT DISTINCT id_cita, id_sede, fecha_cita FROM cita),
p AS (SELECT *, max(fecha_cita) OVER (PARTITION BY id_sede ORDER BY id_cita
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fecha_max_previa FROM a)
SELECT id_cita, id_sede, fecha_cita, fecha_max_previa,
       CAST(date_diff('day', fecha_cita, fecha_max_previa) AS INTEGER) AS dias_atraso
FROM p WHERE date_diff('day', fecha_cita, fecha_max_previa) > 30"""


# ---------------------------------------------------------------- names and people


def municipality_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Municipality names spelled in several ways across customers, salons and staff."""
    spellings = (
        read_table(spark, root, "clientes").select(F.col("comuna_cliente").alias("variante"))
        .unionAll(read_table(spark, root, "sede_pelu").select(F.col("comuna_pelu").alias("variante")))
        .unionAll(read_table(spark, root, "empleados").select(F.col("comuna_emple").alias("variante")))
        .where(F.col("variante").isNotNull())
        .groupBy("variante").agg(F.count(F.lit(1)).alias("filas"))
    )
    folded = spellings.withColumn("forma_normal", fold(F.col("variante")))
    w = Window.partitionBy("forma_normal")
    shared = folded.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
    return shared.select("forma_normal", "variante", "filas")


MUNICIPALITY_NAME_VARIANTS_SQL = """WITH s AS (
  SELECT comuna_cliente AS variante FROM clientes UNION ALL SELECT comuna_pelu FROM sede_pelu
  UNION ALL SELECT comuna_emple FROM empleados),
c AS (SELECT variante, count(*) AS filas FROM s WHERE variante IS NOT NULL GROUP BY 1),
f AS (SELECT *, trim(regexp_replace(lower(strip_accents(variante)), '\\s+', ' ', 'g')) AS forma_normal FROM c)
SELECT forma_normal, variante, CAST(filas AS BIGINT) AS filas FROM f
WHERE forma_normal IN (SELECT forma_normal FROM f GROUP BY 1 HAVING count(*) >= 2)"""


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer records of one person, linked by identity digits or by name, birth date and place."""
    c = read_table(spark, root, "clientes")
    digits = rut.body(F.col("rut_cliente"))
    by_rut = c.where(digits.isNotNull()).select(
        F.col("id_cliente").alias("node"), F.concat(F.lit("r:"), digits).alias("gkey")
    )
    named = c.where(
        F.col("fecha_nacimiento").isNotNull() & F.col("nombre_cliente").isNotNull()
        & F.col("apellido_cliente").isNotNull() & F.col("comuna_cliente").isNotNull()
    ).select(
        F.col("id_cliente").alias("node"),
        F.to_json(F.array(
            F.col("fecha_nacimiento").cast("string"), fold(F.col("nombre_cliente")),
            fold(F.col("apellido_cliente")), fold(F.col("comuna_cliente")),
        )).alias("gkey"),
    )
    memberships = by_rut.unionByName(named.select("node", F.concat(F.lit("p:"), F.col("gkey")).alias("gkey")))
    labels = min_label_components(memberships, "node", "gkey", tasks_for(c))
    assigned = c.select("id_cliente").join(labels.withColumnRenamed("node", "id_cliente"), "id_cliente", "left")
    assigned = assigned.select("id_cliente", F.coalesce("label", "id_cliente").alias("grupo"))
    sizes = assigned.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano"))
    return assigned.join(sizes, "grupo").select("id_cliente", "grupo", "tamano")


_FOLD_SQL = "trim(regexp_replace(lower(strip_accents({c})), '\\s+', ' ', 'g'))"

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE m AS (
  SELECT id_cliente AS node, 'r:' || regexp_extract(rut_cliente, '^([0-9]{{8}})-([0-9]|K|10)$', 1) AS gkey FROM clientes
  WHERE regexp_full_match(coalesce(rut_cliente, ''), '([0-9]{{8}})-([0-9]|K|10)')
  UNION ALL
  SELECT id_cliente, 'p:' || CAST(fecha_nacimiento AS VARCHAR) || '|' || {_FOLD_SQL.format(c="nombre_cliente")} || '|'
         || {_FOLD_SQL.format(c="apellido_cliente")} || '|' || {_FOLD_SQL.format(c="comuna_cliente")}
  FROM clientes WHERE fecha_nacimiento IS NOT NULL AND nombre_cliente IS NOT NULL AND apellido_cliente IS NOT NULL
                  AND comuna_cliente IS NOT NULL),
g AS (SELECT gkey, min(node) AS root FROM m GROUP BY 1),
e AS (SELECT m.node AS a, g.root AS b FROM m JOIN g USING (gkey) UNION SELECT g.root, m.node FROM m JOIN g USING (gkey)),
cc(node, label) AS (SELECT id_cliente, id_cliente FROM clientes
                    UNION SELECT e.b, cc.label FROM cc JOIN e ON e.a = cc.node),
l AS (SELECT node AS id_cliente, min(label) AS grupo FROM cc GROUP BY 1)
SELECT id_cliente, grupo, CAST(count(*) OVER (PARTITION BY grupo) AS BIGINT) AS tamano FROM l"""
