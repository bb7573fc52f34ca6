"""Visits: the appointments every report counts.

A visit is a distinct appointment (re-delivered copies share an ``id_cita`` and are
identical) whose salon exists in ``sede_pelu`` and whose customer exists in ``clientes``.
It carries the salon's municipality and region and the customer's municipality, sex and
birth date as currently stored. This is exactly the content of the warehouse fact table,
so every report can run over either the operational tables or a loaded warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.operators.joins import lookup
from tijera.operators.placement import distinct_with_facts, placed, tasks_for
from tijera.sources.tables import read_table

APPOINTMENT_COLUMNS = [
    "id_cita", "id_sede", "id_emple", "id_cliente", "hora_inicio", "hora_fin", "fecha_cita", "total",
]

# The same definition of visits in DuckDB SQL, shared by the cross-check statements.
VISITS_SQL = """visits AS (
    SELECT DISTINCT c.*, s.comuna_pelu, s.region_pelu, k.comuna_cliente, k.sexo, k.fecha_nacimiento
    FROM cita c
    JOIN sede_pelu s ON s.id_sede = c.id_sede
    JOIN clientes k ON k.id_cliente = c.id_cliente
)"""


def distinct_appointments(cita: DataFrame, where: Column | None = None, tasks: int | None = None) -> DataFrame:
    """One row per id_cita; copies are identical, so any copy is the appointment.

    A row predicate `where` is applied before de-duplication: it gives the same rows
    (copies agree on every column), but it reaches the Parquet scan and shrinks the
    shuffle, which a filter above the de-duplicating aggregate cannot. Appointments are
    placed by key in `tasks` tasks, by default as many as the size of `cita` asks for.
    """
    if where is not None:
        cita = cita.where(where)
    return placed(cita, "id_cita", tasks=tasks or tasks_for(cita)).dropDuplicates(["id_cita"])


def visits_of(
    cita: DataFrame, sede: DataFrame, clientes: DataFrame, where: Column | None = None, tasks: int | None = None
) -> DataFrame:
    cita = cita.select(*APPOINTMENT_COLUMNS) if where is None else cita.select(*APPOINTMENT_COLUMNS).where(where)
    facts = ("comuna_cliente", "sexo", "fecha_nacimiento")
    appts = distinct_with_facts(cita, "id_cita", clientes, "id_cliente", *facts, tasks=tasks or tasks_for(cita))
    with_salon = lookup(appts, sede, "id_sede", "comuna_pelu", "region_pelu", counted=cita)
    return with_salon.select("id_cliente", "id_sede", *[c for c in APPOINTMENT_COLUMNS if c not in ("id_cliente", "id_sede")], "comuna_pelu", "region_pelu", *facts)


def visits(spark: SparkSession, root: str, where: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Visits built from the operational tables under `root`, optionally only those matching `where`."""
    return visits_of(
        read_table(spark, root, "cita"),
        read_table(spark, root, "sede_pelu"),
        read_table(spark, root, "clientes"),
        where,
        tasks,
    )


def in_years(date_col: Column, years: Iterable[int]) -> Column:
    """Date falls in one of the calendar years, as ranges Parquet can prune on."""
    cond = None
    for y in sorted(set(int(v) for v in years)):
        part = (date_col >= F.lit(dt.date(y, 1, 1))) & (date_col < F.lit(dt.date(y + 1, 1, 1)))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def only_years(v: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows of `v` dated in `years`; on the fact table the `anio` partitions are pruned too."""
    years = sorted(set(int(y) for y in years))
    out = v.where(in_years(F.col("fecha_cita"), years))
    if "anio" in v.columns:
        out = out.where(F.col("anio").isin(years))
    return out


def year_of(date_col: Column) -> Column:
    return F.year(date_col).cast("int")


def month_of(date_col: Column) -> Column:
    return F.month(date_col).cast("int")


def duration(v: DataFrame) -> Column:
    """Signed length in seconds; a visit past midnight is negative."""
    return (F.col("hora_fin") - F.col("hora_inicio")).cast("int")
