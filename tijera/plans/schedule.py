"""Rosters, opening hours and bookings laid over each other: free time and occupancy.

An employee is on duty at a salon while inside both a shift there and the salon's opening hours. Whatever ends
before it starts lasts until midnight, and what has no length counts for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.operators.intervals import gaps, intersected, merged
from tijera.plans.visits import distinct_appointments, month_of, year_of
from tijera.sources.tables import read_table

MIDNIGHT = 86400
TIMES = ("hora_inicio", "hora_fin")


def _lasting(df: DataFrame, start: str = "hora_inicio", end: str = "hora_fin") -> DataFrame:
    """Times as `hora_inicio` and `hora_fin`, with ends past midnight at midnight and without empty rows."""
    until = F.when(F.col(end) < F.col(start), F.lit(MIDNIGHT)).otherwise(F.col(end))
    times = df.withColumn("_until", until).where(F.col("_until") > F.col(start))
    return times.select(*[c for c in df.columns if c not in (start, end)], F.col(start).alias("hora_inicio"), F.col("_until").alias("hora_fin"))


def opening_hours(spark: SparkSession, root: str) -> DataFrame:
    """(id_sede, fecha, hora_inicio, hora_fin): disjoint times at which each salon is open."""
    return merged(_lasting(read_table(spark, root, "horario_sede"), "hora_apertura", "hora_cierre"), ["id_sede", "fecha"], *TIMES)


def on_duty(spark: SparkSession, root: str, opening: DataFrame) -> DataFrame:
    """(id_emple, id_sede, fecha, hora_inicio, hora_fin): unbroken times on duty, of any length."""
    shifts = merged(_lasting(read_table(spark, root, "turno_emple")), ["id_emple", "id_sede", "fecha"], *TIMES)
    return intersected(shifts, opening, ["id_sede", "fecha"], *TIMES)


def open_booking_slots(spark: SparkSession, root: str, min_minutes: int = 30) -> DataFrame:
    """Unbroken times of at least `min_minutes` in which an employee is on duty and has no appointment anywhere."""
    duty = on_duty(spark, root, opening_hours(spark, root))
    booked = read_table(spark, root, "cita").select("id_emple", F.col("fecha_cita").alias("fecha"), *TIMES)
    busy = merged(_lasting(booked), ["id_emple", "fecha"], *TIMES)
    free = intersected(duty, gaps(busy, ["id_emple", "fecha"], *TIMES), ["id_emple", "fecha"], *TIMES, how="left")
    long_enough = F.col("hora_fin") - F.col("hora_inicio") >= F.lit(60 * min_minutes)
    return free.where(long_enough).select("id_emple", "id_sede", "fecha", *TIMES)


def salon_occupancy_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per salon and month: staffed opening hours, the booked part of the opening hours, and their ratio.

    Appointments at the same time count in full, so a salon can have more booked than its roster covers.
    """
    opening = opening_hours(spark, root)
    seconds = F.sum((F.col("hora_fin") - F.col("hora_inicio")).cast("bigint"))
    month = ["id_sede", year_of(F.col("fecha")).alias("anio"), month_of(F.col("fecha")).alias("mes")]
    staffed = on_duty(spark, root, opening).groupBy(*month).agg(seconds.alias("segundos_personal"))
    visits = distinct_appointments(read_table(spark, root, "cita").select("id_cita", "id_sede", F.col("fecha_cita").alias("fecha"), *TIMES))
    booked = intersected(_lasting(visits), opening, ["id_sede", "fecha"], *TIMES).groupBy(*month).agg(seconds.alias("_booked"))
    both = staffed.join(booked, ["id_sede", "anio", "mes"], "left")
    both = both.withColumn("segundos_reservados", F.coalesce("_booked", F.lit(0)).cast("bigint")).drop("_booked")
    return both.withColumn("ocupacion", F.col("segundos_reservados") / F.col("segundos_personal"))


def _lasting_sql(name: str, table: str, keys: str, start: str, end: str) -> str:
    return f"""{name} AS (SELECT DISTINCT {keys}, {start} AS a, CASE WHEN {end} < {start} THEN {MIDNIGHT} ELSE {end} END AS b
  FROM {table} WHERE {end} <> {start})"""


# Every time at which anything starts or ends cuts the day into pieces; each piece is tested as a whole.
_PIECES_SQL = f"""{_lasting_sql("t", "turno_emple", "id_emple, id_sede, fecha", "hora_inicio", "hora_fin")},
{_lasting_sql("h", "horario_sede", "id_sede, fecha", "hora_apertura", "hora_cierre")},
{_lasting_sql("c", "cita", "id_emple, fecha_cita AS fecha", "hora_inicio", "hora_fin")},
k AS (SELECT DISTINCT id_emple, id_sede, fecha FROM t),
x AS (SELECT id_emple, id_sede, fecha, unnest([a, b]) AS p FROM t
      UNION SELECT k.id_emple, k.id_sede, k.fecha, unnest([a, b]) FROM k JOIN h USING (id_sede, fecha)
      UNION SELECT k.id_emple, k.id_sede, k.fecha, unnest([a, b]) FROM k JOIN c USING (id_emple, fecha)),
pieces AS (SELECT *, lead(p) OVER (PARTITION BY id_emple, id_sede, fecha ORDER BY p) AS q FROM x),
duty AS (SELECT DISTINCT g.* FROM pieces g JOIN t USING (id_emple, id_sede, fecha) JOIN h USING (id_sede, fecha)
         WHERE q IS NOT NULL AND t.a <= p AND q <= t.b AND h.a <= p AND q <= h.b)"""

OPEN_BOOKING_SLOTS_SQL = f"""WITH {_PIECES_SQL},
taken AS (SELECT DISTINCT d.* FROM duty d JOIN c USING (id_emple, fecha) WHERE c.a <= p AND q <= c.b),
free AS (SELECT * FROM duty EXCEPT SELECT * FROM taken),
f AS (SELECT *, p IS DISTINCT FROM lag(q) OVER (PARTITION BY id_emple, id_sede, fecha ORDER BY p) AS fresh FROM free),
r AS (SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY id_emple, id_sede, fecha ORDER BY p) AS run FROM f)
SELECT id_emple, id_sede, fecha, min(p) AS hora_inicio, max(q) AS hora_fin FROM r
GROUP BY id_emple, id_sede, fecha, run HAVING max(q) - min(p) >= 1800"""

SALON_OCCUPANCY_RATE_SQL = f"""WITH {_PIECES_SQL},
s AS (SELECT id_sede, year(fecha) AS anio, month(fecha) AS mes, sum(q - p) AS staffed FROM duty GROUP BY ALL),
v AS (SELECT DISTINCT id_cita, id_sede, fecha_cita AS fecha, hora_inicio AS a,
             CASE WHEN hora_fin < hora_inicio THEN {MIDNIGHT} ELSE hora_fin END AS b FROM cita),
hp AS (SELECT id_sede, fecha, p, lead(p) OVER (PARTITION BY id_sede, fecha ORDER BY p) AS q
       FROM (SELECT DISTINCT id_sede, fecha, unnest([a, b]) AS p FROM h)),
o AS (SELECT DISTINCT hp.* FROM hp JOIN h USING (id_sede, fecha) WHERE q IS NOT NULL AND h.a <= p AND q <= h.b),
w AS (SELECT v.id_sede, year(fecha) AS anio, month(fecha) AS mes, sum(least(v.b, q) - greatest(v.a, p)) AS booked
      FROM v JOIN o USING (id_sede, fecha) WHERE least(v.b, q) > greatest(v.a, p) GROUP BY ALL)
SELECT id_sede, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes, CAST(staffed AS BIGINT) AS segundos_personal,
       CAST(coalesce(booked, 0) AS BIGINT) AS segundos_reservados, coalesce(booked, 0) / staffed AS ocupacion
FROM s LEFT JOIN w USING (id_sede, anio, mes)"""
