"""Loading and mending the operational database as a whole, under its primary and foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera import schemas
from tijera.operators.joins import attach_facts, lookup, small
from tijera.plans.quality import CUSTOMER_IDENTITY_CLUSTERS_SQL, customer_identity_clusters
from tijera.plans.visits import distinct_appointments
from tijera.sources.insert_dump import INSERT_DUMP_INGEST_SQL, parse_lines, typed_rows
from tijera.sources.tables import append_table, checkpoint_base, read_table, scratch_root

LOADED, MALFORMED, NO_PARENT, REPEATED = "cargada", "mal_formada", "clave_foranea", "clave_repetida"


# ---------------------------------------------------------------- seed lines under the schema's keys


def _held(table: DataFrame, rows: DataFrame, keys: dict[str, str]) -> DataFrame:
    """The distinct key values of `rows` that `table` holds. `keys` maps columns of `rows` to those of `table`.

    A table is usually far larger than what is loaded into it, so it is filtered by the loaded keys and not shuffled.
    """
    wanted = rows.select(*keys).distinct()
    return table.select(*[F.col(there).alias(here) for here, there in keys.items()]).join(small(wanted), list(keys), "left_semi").distinct()


def load_seed_lines(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    """Load the seed lines under `root` into the tables under `target_root`, beside the rows under `root`.

    Returns (id_linea, tabla, estado) for every statement. A line is loaded if it is well formed, if each of its
    references names a row of the parent table or one loaded from these lines, and if no row and no earlier line has
    its key. All verdicts are stored before the first row is written, parents are written before their children, and
    lines that are not loaded go to a quarantine. Both roots may be the same folder.
    """
    checkpoint_base(spark)
    lines = read_table(spark, root, "volcado_sql")
    parsed = parse_lines(lines).checkpoint()
    valid: dict[str, DataFrame] = {}
    verdicts = [parsed.where(~F.col("ok")).select("id_linea", F.lit(MALFORMED).alias("estado"))]
    for table in schemas.OPERATIONAL:
        key = list(schemas.PRIMARY_KEYS[table])
        references = [(column, parent, there) for child, column, parent, there in schemas.FOREIGN_KEYS if child == table]
        rows = typed_rows(parsed, table, keep=("id_linea",)).select("id_linea", *dict.fromkeys([*key, *[r[0] for r in references]]))
        met = rows
        for column, parent, there in references:
            known = _held(read_table(spark, root, parent), rows, {column: there})
            arriving = valid[parent].select(F.col(there).alias(column))
            known = known.unionByName(arriving).distinct().withColumn("_known", F.lit(True))
            met = lookup(met, known, column, "_known").drop("_known")
        valid[table] = met.checkpoint()
        first = valid[table].groupBy(*key).agg(F.min("id_linea").alias("id_linea"))
        taken = _held(read_table(spark, root, table), valid[table], {k: k for k in key})
        loaded = first.join(taken, key, "left_anti").select("id_linea", F.lit(LOADED).alias("estado"))
        sound = valid[table].select("id_linea", F.lit(REPEATED).alias("_repeated"))
        judged = rows.select("id_linea").join(sound, "id_linea", "left").join(loaded, "id_linea", "left")
        verdicts.append(judged.select("id_linea", F.coalesce("estado", "_repeated", F.lit(NO_PARENT)).alias("estado")))
    judged = parsed.join(reduce(DataFrame.unionByName, verdicts), "id_linea").checkpoint()

    for table in schemas.OPERATIONAL:
        append_table(typed_rows(judged.where(F.col("estado") == LOADED), table), target_root, table)
    refused = judged.where(F.col("estado") != LOADED).select("id_linea", "archivo", "estado", "motivo")
    refused.join(lines.select("id_linea", "texto"), "id_linea").write.mode("append").parquet(f"{target_root}/cuarentena_volcado.parquet")
    return judged.select("id_linea", "tabla", "estado")


def seed_database_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the seed lines under `root` as additions to its tables, written to a new folder."""
    return load_seed_lines(spark, root, scratch_root(spark, "seed"))


def _seed_load_sql() -> str:
    """Every table's lines in dependency order: (id_linea, key, references), then those whose references resolve."""
    steps = [f"p AS ({INSERT_DUMP_INGEST_SQL})"]
    verdicts = ["SELECT id_linea, tabla, 'mal_formada' AS estado FROM p WHERE NOT ok"]
    for t in schemas.OPERATIONAL:
        names, key = schemas.columns(t), schemas.PRIMARY_KEYS[t]
        references = [f for f in schemas.FOREIGN_KEYS if f[0] == t]
        columns = dict.fromkeys([*key, *[f[1] for f in references]])
        values = ", ".join(f"CAST(valores[{names.index(c) + 1}] AS BIGINT) AS {c}" for c in columns)
        steps.append(f"l_{t} AS (SELECT id_linea, {values} FROM p WHERE ok AND tabla = '{t}')")
        met = " AND ".join(f"{c} IN (SELECT {k} FROM {parent} UNION ALL SELECT {k} FROM v_{parent})" for _, c, parent, k in references)
        steps.append(f"v_{t} AS (SELECT * FROM l_{t} WHERE {met or 'TRUE'})")
        keys = ", ".join(key)
        verdicts.append(f"""SELECT l.id_linea, '{t}', CASE WHEN v.id_linea IS NULL THEN 'clave_foranea'
  WHEN v.place > 1 OR ({', '.join('l.' + k for k in key)}) IN (SELECT ({keys}) FROM {t}) THEN 'clave_repetida' ELSE 'cargada' END
FROM l_{t} l LEFT JOIN (SELECT id_linea, row_number() OVER (PARTITION BY {keys} ORDER BY id_linea) AS place FROM v_{t}) v USING (id_linea)""")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(verdicts)


SEED_DATABASE_LOAD_SQL = _seed_load_sql()


# ---------------------------------------------------------------- one record per person


def merge_customers(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    """Merge customers registered several times, and write the mended tables to `target_root`.

    Of each person's records the one with the smallest key stays as it is, and all appointments of the others pass
    to it. `clientes` and `cita` are written in full, and `clientes_fusionados` names the kept key for every old one.
    Returns (id_cliente, registros, num_citas, total_gasto) for every person.
    """
    checkpoint_base(spark)
    clientes = read_table(spark, root, "clientes")
    people = customer_identity_clusters(spark, root).select("id_cliente", F.col("grupo").alias("kept")).checkpoint()
    appointments = distinct_appointments(read_table(spark, root, "cita"))
    # Appointments are added up per customer first, so the many of one account are never gathered.
    spent = appointments.groupBy("id_cliente").agg(F.count("*").alias("n"), F.sum("total").alias("gasto")).checkpoint()

    merged = people.select("id_cliente", "kept").distinct()
    merged.select("id_cliente", F.col("kept").alias("id_cliente_final")).write.parquet(f"{target_root}/clientes_fusionados.parquet")
    append_table(clientes.join(merged.where("id_cliente = kept").select("id_cliente"), "id_cliente", "left_semi"), target_root, "clientes")
    moves = merged.where("id_cliente <> kept").join(spent.select("id_cliente", "n"), "id_cliente")
    moved = attach_facts(appointments, moves, "id_cliente", how="left")
    append_table(moved.withColumn("id_cliente", F.coalesce("kept", "id_cliente")), target_root, "cita")

    counted = people.groupBy("id_cliente", "kept").agg(F.count("*").alias("records")).join(spent, "id_cliente", "left")
    return counted.groupBy(F.col("kept").alias("id_cliente")).agg(
        F.sum("records").alias("registros"), F.coalesce(F.sum("n"), F.lit(0)).alias("num_citas"),
        F.coalesce(F.sum("gasto"), F.lit(0)).cast("decimal(29,2)").alias("total_gasto"))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge the customers under `root` that are the same person, with their appointments, in a new folder."""
    return merge_customers(spark, root, scratch_root(spark, "merged"))


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""WITH g AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
s AS (SELECT id_cliente, count(*) AS n, sum(total) AS gasto FROM (SELECT DISTINCT * FROM cita) GROUP BY 1)
SELECT grupo AS id_cliente, CAST(count(*) AS BIGINT) AS registros, CAST(coalesce(sum(n), 0) AS BIGINT) AS num_citas,
       CAST(coalesce(sum(gasto), 0) AS DECIMAL(29,2)) AS total_gasto
FROM g LEFT JOIN s USING (id_cliente) GROUP BY grupo"""
