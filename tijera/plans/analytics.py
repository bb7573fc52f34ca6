"""Operational analytics over visits: demand, revenue, customers and staff load.

Every job aggregates before it joins or ranks, so the rows that reach a window or a
shuffle are bounded by the number of groups (salons x days, customers x months, ...)
rather than by the number of appointments. ``*_SQL`` constants state each result in
DuckDB SQL over the operational tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tijera.functions.timeofday import hms
from tijera.operators.joins import keep_known, lookup, small
from tijera.operators.placement import placed, tasks_for
from tijera.plans.visits import (
    VISITS_SQL, distinct_appointments, duration, in_years, month_of, visits, year_of,
)
from tijera.sources.tables import read_table

_DATE0 = dt.date(1970, 1, 1)


def _day_number(col):
    return F.datediff(col, F.lit(_DATE0))


# ---------------------------------------------------------------- monthly_cohort_retention


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by first-visit month, and how many are active in each later month."""
    active = _customer_dates(spark, root, F.trunc("fecha_cita", "month")).withColumnRenamed("dia", "mes_visita")
    w = Window.partitionBy("id_cliente")
    active = active.withColumn("mes_cohorte", F.min("mes_visita").over(w))
    active = active.withColumn(
        "meses_desde", F.months_between("mes_visita", "mes_cohorte").cast("int")
    ).withColumn("cohorte", F.date_format("mes_cohorte", "yyyy-MM"))
    counts = active.groupBy("cohorte", "meses_desde").agg(F.count(F.lit(1)).alias("clientes_activos"))
    sizes = active.where(F.col("meses_desde") == 0).groupBy("cohorte").agg(F.count(F.lit(1)).alias("tamano_cohorte"))
    return counts.join(small(sizes), "cohorte").select("cohorte", "meses_desde", "clientes_activos", "tamano_cohorte")


MONTHLY_COHORT_RETENTION_SQL = f"""WITH {VISITS_SQL},
a AS (SELECT DISTINCT id_cliente, date_trunc('month', fecha_cita) AS m FROM visits),
f AS (SELECT id_cliente, min(m) AS c FROM a GROUP BY 1),
j AS (SELECT strftime(f.c, '%Y-%m') AS cohorte,
             CAST((year(a.m) - year(f.c)) * 12 + month(a.m) - month(f.c) AS INTEGER) AS meses_desde, a.id_cliente
      FROM a JOIN f USING (id_cliente))
SELECT cohorte, meses_desde, CAST(count(*) AS BIGINT) AS clientes_activos,
       CAST((SELECT count(*) FROM f WHERE strftime(f.c, '%Y-%m') = j.cohorte) AS BIGINT) AS tamano_cohorte
FROM j GROUP BY cohorte, meses_desde"""


# ---------------------------------------------------------------- lapsed_customers


def lapsed_customers(spark: SparkSession, root: str, dias: int = 365, fecha_ref: dt.date | None = None) -> DataFrame:
    """Customers whose last visit lies more than `dias` days before the reference date."""
    v = visits(spark, root)
    if fecha_ref is None:
        fecha_ref = v.agg(F.max("fecha_cita")).first()[0]
    if fecha_ref is None:
        return spark.createDataFrame([], "id_cliente bigint, ultima_visita date, dias_sin_visita int, gasto_total decimal(29,2)")
    ref = F.lit(fecha_ref).cast("date")
    upto = v.where(F.col("fecha_cita") <= ref).withColumn("fecha_ref", ref)
    per = upto.groupBy("id_cliente", "fecha_ref").agg(
        F.max("fecha_cita").alias("ultima_visita"), F.sum("total").alias("gasto_total")
    )
    per = per.withColumn("dias_sin_visita", F.datediff("fecha_ref", "ultima_visita").cast("int"))
    return per.where(F.col("dias_sin_visita") > int(dias)).select(
        "id_cliente", "ultima_visita", "dias_sin_visita", "gasto_total"
    )


LAPSED_CUSTOMERS_SQL = f"""WITH {VISITS_SQL},
r AS (SELECT max(fecha_cita) AS ref FROM visits),
p AS (SELECT id_cliente, max(fecha_cita) AS ultima_visita, sum(total) AS g FROM visits, r
      WHERE fecha_cita <= r.ref GROUP BY 1)
SELECT id_cliente, ultima_visita, CAST(date_diff('day', ultima_visita, r.ref) AS INTEGER) AS dias_sin_visita,
       CAST(g AS DECIMAL(29,2)) AS gasto_total
FROM p, r WHERE date_diff('day', ultima_visita, r.ref) > 365"""


# ---------------------------------------------------------------- weekday_hour_load


def weekday_hour_load(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each salon by weekday (1 = Monday) and starting hour."""
    v = visits(spark, root)
    return v.groupBy(
        "id_sede",
        (F.weekday("fecha_cita") + 1).cast("int").alias("dia_semana"),
        F.floor(F.col("hora_inicio") / 3600).cast("int").alias("hora"),
    ).agg(F.count(F.lit(1)).alias("num_citas"))


WEEKDAY_HOUR_LOAD_SQL = f"""WITH {VISITS_SQL}
SELECT id_sede, CAST(isodow(fecha_cita) AS INTEGER) AS dia_semana, CAST(hora_inicio // 3600 AS INTEGER) AS hora,
       CAST(count(*) AS BIGINT) AS num_citas
FROM visits GROUP BY ALL"""


# ---------------------------------------------------------------- employee_utilization_by_month


def employee_utilization_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and month: appointments, booked minutes and distinct working days."""
    a = distinct_appointments(read_table(spark, root, "cita").select("id_cita", "id_emple", "hora_inicio", "hora_fin", "fecha_cita"))
    booked = F.when(F.col("hora_fin") > F.col("hora_inicio"), F.col("hora_fin") - F.col("hora_inicio")).otherwise(0)
    out = a.groupBy("id_emple", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.count(F.lit(1)).alias("num_citas"),
        F.sum(booked.cast("bigint")).alias("segundos"),
        F.count_distinct("fecha_cita").alias("dias_trabajados"),
    )
    return out.select(
        "id_emple", "anio", "mes", "num_citas",
        F.floor(F.col("segundos") / 60).cast("bigint").alias("minutos_reservados"), "dias_trabajados",
    )


EMPLOYEE_UTILIZATION_BY_MONTH_SQL = """WITH a AS (SELECT DISTINCT * FROM cita)
SELECT id_emple, CAST(year(fecha_cita) AS INTEGER) AS anio, CAST(month(fecha_cita) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS num_citas,
       CAST(sum(CASE WHEN hora_fin > hora_inicio THEN hora_fin - hora_inicio ELSE 0 END) // 60 AS BIGINT)
         AS minutos_reservados,
       CAST(count(DISTINCT fecha_cita) AS BIGINT) AS dias_trabajados
FROM a GROUP BY ALL"""


# ---------------------------------------------------------------- salon_concurrency_peak


def salon_concurrency_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per salon and day, the most appointments running at once and when that first happens.

    A sweep over instants: each appointment adds one at its start and removes one at its
    end. Events are first counted per (salon, day, instant), so the window that runs the
    cumulative sum sees at most one row per second of the day however busy a salon is.
    At an instant, ends apply before starts (half-open intervals that only touch do not
    overlap), so the number running just after an instant is the cumulative sum through
    it, and the peak is always reached at some start.
    """
    cita = read_table(spark, root, "cita").select("id_cita", "id_sede", "fecha_cita", "hora_inicio", "hora_fin")
    a = distinct_appointments(cita, F.col("hora_fin") > F.col("hora_inicio"))
    # Counted and swept by salon and day below, so each task gets as many days as it can hold.
    a = placed(a, "id_sede", "fecha_cita", tasks=tasks_for(cita))
    events = a.select(
        "id_sede", "fecha_cita",
        F.explode(F.array(
            F.struct(F.col("hora_inicio").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("hora_fin").alias("t"), F.lit(-1).alias("d")),
        )).alias("e"),
    ).select("id_sede", "fecha_cita", "e.t", "e.d")
    per_instant = events.groupBy("id_sede", "fecha_cita", "t").agg(F.sum("d").alias("delta"))
    w = Window.partitionBy("id_sede", "fecha_cita").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = per_instant.withColumn("n", F.sum("delta").over(w))
    best = running.groupBy("id_sede", "fecha_cita").agg(F.max(F.struct(F.col("n"), (-F.col("t")).alias("nt"))).alias("b"))
    return best.select(
        "id_sede", "fecha_cita", F.col("b.n").cast("bigint").alias("simultaneas"),
        hms(-F.col("b.nt")).alias("hora_pico"),
    )


SALON_CONCURRENCY_PEAK_SQL = """WITH a AS (SELECT DISTINCT id_cita, id_sede, fecha_cita, hora_inicio, hora_fin FROM cita
           WHERE hora_fin > hora_inicio),
c AS (SELECT x.id_sede, x.fecha_cita, x.hora_inicio AS t, count(*) AS n
      FROM a x JOIN a y ON x.id_sede = y.id_sede AND x.fecha_cita = y.fecha_cita
       AND y.hora_inicio <= x.hora_inicio AND x.hora_inicio < y.hora_fin
      GROUP BY x.id_sede, x.fecha_cita, x.id_cita, x.hora_inicio),
r AS (SELECT *, row_number() OVER (PARTITION BY id_sede, fecha_cita ORDER BY n DESC, t) AS rn FROM c)
SELECT id_sede, fecha_cita, CAST(n AS BIGINT) AS simultaneas,
       printf('%02d:%02d:%02d', t // 3600, (t % 3600) // 60, t % 60) AS hora_pico
FROM r WHERE rn = 1"""


# ---------------------------------------------------------------- cross_municipality_visits


def cross_municipality_visits(spark: SparkSession, root: str) -> DataFrame:
    """Per customer municipality, visits at salons of the same municipality and their share."""
    v = visits(spark, root)
    out = v.groupBy("comuna_cliente").agg(
        F.count(F.lit(1)).alias("num_citas"),
        F.sum(F.when(F.col("comuna_pelu") == F.col("comuna_cliente"), 1).otherwise(0)).cast("bigint").alias("citas_locales"),
    )
    return out.withColumn("proporcion_local", (F.col("citas_locales") / F.col("num_citas")).cast("double"))


CROSS_MUNICIPALITY_VISITS_SQL = f"""WITH {VISITS_SQL}
SELECT comuna_cliente, CAST(count(*) AS BIGINT) AS num_citas,
       CAST(sum(CASE WHEN comuna_pelu = comuna_cliente THEN 1 ELSE 0 END) AS BIGINT) AS citas_locales,
       CAST(sum(CASE WHEN comuna_pelu = comuna_cliente THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS proporcion_local
FROM visits GROUP BY 1"""


# ---------------------------------------------------------------- visit_duration_histogram


def duration_band(d):
    return (
        F.when(d < 0, F.lit("negativa"))
        .when(d <= 1800, F.lit("0-30"))
        .when(d <= 3600, F.lit("31-60"))
        .when(d <= 5400, F.lit("61-90"))
        .when(d <= 7200, F.lit("91-120"))
        .otherwise(F.lit(">120"))
    )


def visit_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each salon counted by duration band."""
    v = visits(spark, root)
    return v.groupBy("id_sede", duration_band(duration(v)).alias("tramo")).agg(F.count(F.lit(1)).alias("num_citas"))


VISIT_DURATION_HISTOGRAM_SQL = f"""WITH {VISITS_SQL}
SELECT id_sede,
       CASE WHEN hora_fin - hora_inicio < 0 THEN 'negativa' WHEN hora_fin - hora_inicio <= 1800 THEN '0-30'
            WHEN hora_fin - hora_inicio <= 3600 THEN '31-60' WHEN hora_fin - hora_inicio <= 5400 THEN '61-90'
            WHEN hora_fin - hora_inicio <= 7200 THEN '91-120' ELSE '>120' END AS tramo,
       CAST(count(*) AS BIGINT) AS num_citas
FROM visits GROUP BY ALL"""


# ---------------------------------------------------------------- customer_age_band_spend


def completed_years(birth, on):
    """Whole years from `birth` to `on`; a 29 February birthday completes on 1 March."""
    before = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return (F.year(on) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def customer_age_band_spend(spark: SparkSession, root: str) -> DataFrame:
    """Visits, revenue and customers by age band at the visit and sex."""
    v = visits(spark, root)
    age = completed_years(F.col("fecha_nacimiento"), F.col("fecha_cita"))
    band = (
        F.when(age < 18, F.lit("<18")).when(age <= 29, F.lit("18-29")).when(age <= 44, F.lit("30-44"))
        .when(age <= 59, F.lit("45-59")).otherwise(F.lit("60+"))
    )
    return v.groupBy(band.alias("tramo_edad"), "sexo").agg(
        F.count(F.lit(1)).alias("num_citas"), F.sum("total").alias("ingresos"),
        F.count_distinct("id_cliente").alias("clientes"),
    )


CUSTOMER_AGE_BAND_SPEND_SQL = f"""WITH {VISITS_SQL},
a AS (SELECT *, year(fecha_cita) - year(fecha_nacimiento)
              - CASE WHEN month(fecha_cita) * 100 + day(fecha_cita) < month(fecha_nacimiento) * 100 + day(fecha_nacimiento)
                     THEN 1 ELSE 0 END AS age FROM visits)
SELECT CASE WHEN age < 18 THEN '<18' WHEN age <= 29 THEN '18-29' WHEN age <= 44 THEN '30-44'
            WHEN age <= 59 THEN '45-59' ELSE '60+' END AS tramo_edad, sexo,
       CAST(count(*) AS BIGINT) AS num_citas, CAST(sum(total) AS DECIMAL(29,2)) AS ingresos,
       CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes
FROM a GROUP BY ALL"""


# ---------------------------------------------------------------- top_services_by_region


def top_services_by_region(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k services booked in most visits in each salon region (lower id wins ties)."""
    v = visits(spark, root).select("id_cita", "region_pelu")
    servicio = read_table(spark, root, "servicio")
    lines = keep_known(read_table(spark, root, "cita_detalle").select("id_cita", "id_serv").distinct(), servicio, "id_serv")
    booked = lines.join(v, "id_cita")
    counts = booked.groupBy("region_pelu", "id_serv").agg(F.count(F.lit(1)).alias("citas"))
    w = Window.partitionBy("region_pelu").orderBy(F.col("citas").desc(), F.col("id_serv").asc())
    top = counts.withColumn("puesto", F.row_number().over(w).cast("int")).where(F.col("puesto") <= int(k))
    return lookup(top, servicio, "id_serv", "tipo_serv").select("region_pelu", "puesto", "id_serv", "tipo_serv", "citas")


TOP_SERVICES_BY_REGION_SQL = f"""WITH {VISITS_SQL},
b AS (SELECT DISTINCT v.id_cita, v.region_pelu, d.id_serv FROM visits v JOIN cita_detalle d ON d.id_cita = v.id_cita
      JOIN servicio s ON s.id_serv = d.id_serv),
c AS (SELECT region_pelu, id_serv, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region_pelu ORDER BY n DESC, id_serv) AS rn FROM c)
SELECT r.region_pelu, CAST(rn AS INTEGER) AS puesto, r.id_serv, s.tipo_serv, CAST(n AS BIGINT) AS citas
FROM r JOIN servicio s ON s.id_serv = r.id_serv WHERE rn <= 3"""


# ---------------------------------------------------------------- salon_monthly_revenue


def salon_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Visits, revenue and distinct customers of each salon per calendar month."""
    v = visits(spark, root)
    return v.groupBy("id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.count(F.lit(1)).alias("num_citas"), F.sum("total").alias("ingresos"),
        F.count_distinct("id_cliente").alias("clientes_distintos"),
    )


SALON_MONTHLY_REVENUE_SQL = f"""WITH {VISITS_SQL}
SELECT id_sede, CAST(year(fecha_cita) AS INTEGER) AS anio, CAST(month(fecha_cita) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS num_citas, CAST(sum(total) AS DECIMAL(29,2)) AS ingresos,
       CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes_distintos
FROM visits GROUP BY ALL"""


# ---------------------------------------------------------------- revenue_by_region


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Visits and revenue per salon region and year; a null region is its own group."""
    v = visits(spark, root)
    return v.groupBy("region_pelu", year_of(F.col("fecha_cita")).alias("anio")).agg(
        F.count(F.lit(1)).alias("num_citas"), F.sum("total").alias("ingresos")
    )


REVENUE_BY_REGION_SQL = f"""WITH {VISITS_SQL}
SELECT region_pelu, CAST(year(fecha_cita) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS num_citas,
       CAST(sum(total) AS DECIMAL(29,2)) AS ingresos
FROM visits GROUP BY ALL"""


# ---------------------------------------------------------------- rolling_salon_revenue


def rolling_salon_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of each salon with its trailing 28-calendar-day total."""
    v = visits(spark, root)
    daily = v.groupBy("id_sede", "fecha_cita").agg(F.sum("total").alias("ingresos_dia"))
    w = Window.partitionBy("id_sede").orderBy(_day_number(F.col("fecha_cita"))).rangeBetween(-27, 0)
    return daily.withColumn("ingresos_28d", F.sum("ingresos_dia").over(w).cast("decimal(29,2)")).select(
        "id_sede", "fecha_cita", "ingresos_dia", "ingresos_28d"
    )


ROLLING_SALON_REVENUE_SQL = f"""WITH {VISITS_SQL},
d AS (SELECT id_sede, fecha_cita, sum(total) AS s FROM visits GROUP BY ALL)
SELECT a.id_sede, a.fecha_cita, CAST(a.s AS DECIMAL(29,2)) AS ingresos_dia,
       CAST(sum(b.s) AS DECIMAL(29,2)) AS ingresos_28d
FROM d a JOIN d b ON a.id_sede = b.id_sede AND b.fecha_cita BETWEEN a.fecha_cita - INTERVAL 27 DAY AND a.fecha_cita
GROUP BY a.id_sede, a.fecha_cita, a.s"""


# ---------------------------------------------------------------- year_over_year_salon_growth


def year_over_year_salon_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of each salon against the same month one year earlier."""
    v = visits(spark, root)
    monthly = v.groupBy("id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.sum("total").alias("ingresos")
    )
    prev = monthly.select(
        "id_sede", (F.col("anio") + 1).alias("anio"), "mes", F.col("ingresos").alias("ingresos_anio_previo")
    )
    out = monthly.join(prev, ["id_sede", "anio", "mes"], "left")
    growth = F.when(
        F.col("ingresos_anio_previo").isNotNull() & (F.col("ingresos_anio_previo") != 0),
        ((F.col("ingresos") - F.col("ingresos_anio_previo")).cast("double") / F.col("ingresos_anio_previo").cast("double")),
    )
    return out.select("id_sede", "anio", "mes", "ingresos", "ingresos_anio_previo", growth.alias("crecimiento"))


YEAR_OVER_YEAR_SALON_GROWTH_SQL = f"""WITH {VISITS_SQL},
m AS (SELECT id_sede, CAST(year(fecha_cita) AS INTEGER) AS anio, CAST(month(fecha_cita) AS INTEGER) AS mes,
             CAST(sum(total) AS DECIMAL(29,2)) AS ingresos FROM visits GROUP BY ALL)
SELECT a.id_sede, a.anio, a.mes, a.ingresos, b.ingresos AS ingresos_anio_previo,
       CASE WHEN b.ingresos IS NULL OR b.ingresos = 0 THEN NULL
            ELSE CAST(a.ingresos - b.ingresos AS DOUBLE) / CAST(b.ingresos AS DOUBLE) END AS crecimiento
FROM m a LEFT JOIN m b ON a.id_sede = b.id_sede AND a.mes = b.mes AND b.anio = a.anio - 1"""


# ---------------------------------------------------------------- staff_cost_vs_revenue


def staff_cost_vs_revenue(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Per salon: current headcount and monthly payroll against its revenue in one year."""
    sede = read_table(spark, root, "sede_pelu").select("id_sede")
    staff = read_table(spark, root, "empleados").groupBy("id_sede").agg(
        F.count(F.lit(1)).alias("n_empleados"), F.sum("sueldo").alias("planilla_mensual")
    )
    v = visits(spark, root, in_years(F.col("fecha_cita"), [year]))
    revenue = v.groupBy("id_sede").agg(F.sum("total").alias("ingresos_anio"))
    out = sede.join(staff, "id_sede", "left").join(revenue, "id_sede", "left")
    zero = F.lit(0).cast("decimal(29,2)")
    return out.select(
        "id_sede",
        F.coalesce("n_empleados", F.lit(0)).cast("bigint").alias("n_empleados"),
        F.coalesce("planilla_mensual", zero).cast("decimal(29,2)").alias("planilla_mensual"),
        F.coalesce("ingresos_anio", zero).cast("decimal(29,2)").alias("ingresos_anio"),
    )


STAFF_COST_VS_REVENUE_SQL = f"""WITH {VISITS_SQL},
e AS (SELECT id_sede, count(*) AS n, sum(sueldo) AS p FROM empleados GROUP BY 1),
r AS (SELECT id_sede, sum(total) AS t FROM visits WHERE year(fecha_cita) = 2023 GROUP BY 1)
SELECT s.id_sede, CAST(coalesce(e.n, 0) AS BIGINT) AS n_empleados,
       CAST(coalesce(e.p, 0) AS DECIMAL(29,2)) AS planilla_mensual,
       CAST(coalesce(r.t, 0) AS DECIMAL(29,2)) AS ingresos_anio
FROM sede_pelu s LEFT JOIN e ON e.id_sede = s.id_sede LEFT JOIN r ON r.id_sede = s.id_sede"""


# ---------------------------------------------------------------- line items


def distinct_lines(detalle: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct (id_cita, id_serv, id_prod) triples with their largest non-null quantity.

    Lines are hash-partitioned by appointment alone, which also satisfies the grouping by
    the whole triple; the result is then already placed for joining visits on id_cita
    (visits are partitioned by id_cita by their own de-duplication) if both have as many `tasks`.
    """
    return placed(detalle, "id_cita", tasks=tasks or tasks_for(detalle)).groupBy("id_cita", "id_serv", "id_prod").agg(F.max("cantidad").alias("cantidad"))


def booked_lines(spark: SparkSession, root: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Visits (id_cita and `columns`) and distinct line items, placed alike so that they join where they are."""
    detalle = read_table(spark, root, "cita_detalle")
    tasks = tasks_for(read_table(spark, root, "cita"), detalle)
    return visits(spark, root, tasks=tasks).select("id_cita", *columns), distinct_lines(detalle, tasks)


LINES_SQL = """lines AS (SELECT id_cita, id_serv, id_prod, max(cantidad) AS cantidad FROM cita_detalle GROUP BY ALL)"""


def service_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Visits, line items and units of each service per calendar month."""
    v, lines = booked_lines(spark, root, "fecha_cita")
    servicio = read_table(spark, root, "servicio")
    lines = keep_known(lines, servicio, "id_serv").join(v, "id_cita")
    # Two plain aggregations instead of a distinct count beside other aggregates (which
    # Spark plans with an Expand): first per visit and service, then per service and month.
    per_visit = lines.groupBy("id_serv", "id_cita", year_of(F.col("fecha_cita")).alias("anio"),
                              month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("unidades")
    )
    out = per_visit.groupBy("id_serv", "anio", "mes").agg(
        F.count(F.lit(1)).alias("citas"), F.sum("lineas").alias("lineas"),
        F.coalesce(F.sum("unidades"), F.lit(0)).cast("bigint").alias("unidades"),
    )
    return lookup(out, servicio, "id_serv", "tipo_serv").select(
        "id_serv", "tipo_serv", "anio", "mes", "citas", "lineas", "unidades"
    )


SERVICE_DEMAND_BY_MONTH_SQL = f"""WITH {VISITS_SQL}, {LINES_SQL}
SELECT l.id_serv, s.tipo_serv, CAST(year(v.fecha_cita) AS INTEGER) AS anio, CAST(month(v.fecha_cita) AS INTEGER) AS mes,
       CAST(count(DISTINCT l.id_cita) AS BIGINT) AS citas, CAST(count(*) AS BIGINT) AS lineas,
       CAST(coalesce(sum(l.cantidad), 0) AS BIGINT) AS unidades
FROM lines l JOIN (SELECT DISTINCT id_cita, fecha_cita FROM visits) v ON v.id_cita = l.id_cita
JOIN servicio s ON s.id_serv = l.id_serv GROUP BY ALL"""


def product_consumption_by_salon(spark: SparkSession, root: str) -> DataFrame:
    """Lines and units of each product used at each salon over all time."""
    v, lines = booked_lines(spark, root, "id_sede")
    producto = read_table(spark, root, "producto")
    lines = keep_known(lines, producto, "id_prod").join(v, "id_cita")
    out = lines.groupBy("id_sede", "id_prod").agg(
        F.count(F.lit(1)).alias("lineas"), F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("unidades")
    )
    return lookup(out, producto, "id_prod", "nombre_prod").select("id_sede", "id_prod", "nombre_prod", "lineas", "unidades")


PRODUCT_CONSUMPTION_BY_SALON_SQL = f"""WITH {VISITS_SQL}, {LINES_SQL}
SELECT v.id_sede, l.id_prod, p.nombre_prod, CAST(count(*) AS BIGINT) AS lineas,
       CAST(coalesce(sum(l.cantidad), 0) AS BIGINT) AS unidades
FROM lines l JOIN (SELECT DISTINCT id_cita, id_sede FROM visits) v ON v.id_cita = l.id_cita
JOIN producto p ON p.id_prod = l.id_prod GROUP BY ALL"""


# ---------------------------------------------------------------- customers


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: visits, total spend, first and last visit and salons visited."""
    v = visits(spark, root)
    return v.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("num_citas"), F.sum("total").alias("gasto_total"),
        F.min("fecha_cita").alias("primera_visita"), F.max("fecha_cita").alias("ultima_visita"),
        F.count_distinct("id_sede").alias("salones"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {VISITS_SQL}
SELECT id_cliente, CAST(count(*) AS BIGINT) AS num_citas, CAST(sum(total) AS DECIMAL(29,2)) AS gasto_total,
       min(fecha_cita) AS primera_visita, max(fecha_cita) AS ultima_visita,
       CAST(count(DISTINCT id_sede) AS BIGINT) AS salones
FROM visits GROUP BY 1"""


def _customer_dates(spark: SparkSession, root: str, day) -> DataFrame:
    """Distinct (id_cliente, dia) of all visits, each customer's in one task.

    Repeated ones are removed by customer and date first, so that a customer with a large share of the visits has
    no more rows than there are dates when their rows meet.
    """
    tasks = tasks_for(read_table(spark, root, "cita"))
    days = placed(visits(spark, root).select("id_cliente", day.alias("dia")), "id_cliente", "dia", tasks=tasks).distinct()
    return placed(days, "id_cliente", tasks=tasks)


def customer_revisit_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per returning customer, mean and longest gap in days between consecutive visit dates.

    Visits are first reduced to distinct (customer, date) pairs, so the window per
    customer is bounded by the number of calendar days even for the walk-in account.
    """
    days = _customer_dates(spark, root, F.col("fecha_cita")).withColumnRenamed("dia", "fecha_cita")
    w = Window.partitionBy("id_cliente").orderBy("fecha_cita")
    gaps = days.withColumn("gap", F.datediff("fecha_cita", F.lag("fecha_cita").over(w)))
    out = gaps.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("fechas"), F.max("gap").cast("int").alias("dias_max"),
        F.min("fecha_cita").alias("f0"), F.max("fecha_cita").alias("f1"),
    ).where(F.col("fechas") >= 2)
    return out.select(
        "id_cliente", "fechas",
        (F.datediff("f1", "f0").cast("double") / (F.col("fechas") - 1)).alias("dias_promedio"), "dias_max",
    )


CUSTOMER_REVISIT_INTERVAL_SQL = f"""WITH {VISITS_SQL},
d AS (SELECT DISTINCT id_cliente, fecha_cita FROM visits),
g AS (SELECT id_cliente, fecha_cita,
             date_diff('day', lag(fecha_cita) OVER (PARTITION BY id_cliente ORDER BY fecha_cita), fecha_cita) AS gap
      FROM d)
SELECT id_cliente, CAST(count(*) AS BIGINT) AS fechas, CAST(avg(gap) AS DOUBLE) AS dias_promedio,
       CAST(max(gap) AS INTEGER) AS dias_max
FROM g GROUP BY 1 HAVING count(*) >= 2"""


# ---------------------------------------------------------------- staff mobility and new customers


def employee_home_salon_share(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and month: visits served, how many at the employee's home salon, and the share.

    Staff are booked across the chain, so this shows who works away from home and how much.
    Only employees present in empleados count; the home salon is empleados.id_sede as stored now.
    """
    v = visits(spark, root)
    staff = read_table(spark, root, "empleados").select("id_emple", F.col("id_sede").alias("sede_propia"))
    served = v.join(small(staff), "id_emple")
    out = served.groupBy("id_emple", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.count(F.lit(1)).alias("num_citas"),
        F.sum((F.col("id_sede") == F.col("sede_propia")).cast("bigint")).alias("citas_en_sede_propia"),
    )
    return out.withColumn("proporcion_propia", (F.col("citas_en_sede_propia") / F.col("num_citas")).cast("double"))


EMPLOYEE_HOME_SALON_SHARE_SQL = f"""WITH {VISITS_SQL}
SELECT v.id_emple, CAST(year(v.fecha_cita) AS INTEGER) AS anio, CAST(month(v.fecha_cita) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS num_citas,
       CAST(sum(CASE WHEN v.id_sede = e.id_sede THEN 1 ELSE 0 END) AS BIGINT) AS citas_en_sede_propia,
       CAST(sum(CASE WHEN v.id_sede = e.id_sede THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS proporcion_propia
FROM visits v JOIN empleados e ON e.id_emple = v.id_emple GROUP BY ALL"""


def salon_new_customer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per salon and month: visits, visits made on the customer's first day at the chain, and the share.

    A customer's first day is their earliest visit date anywhere in the chain; every visit
    on that day counts as new. The first days are one aggregate per customer, joined back
    by customer (a skewed key: adaptive execution splits the walk-in account's partition).
    """
    v = visits(spark, root)
    first = v.groupBy("id_cliente").agg(F.min("fecha_cita").alias("primera"))
    marked = v.join(small(first), "id_cliente")
    out = marked.groupBy("id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.count(F.lit(1)).alias("num_citas"),
        F.sum((F.col("fecha_cita") == F.col("primera")).cast("bigint")).alias("citas_primera_vez"),
    )
    return out.withColumn("proporcion_nuevos", (F.col("citas_primera_vez") / F.col("num_citas")).cast("double"))


SALON_NEW_CUSTOMER_SHARE_SQL = f"""WITH {VISITS_SQL},
f AS (SELECT id_cliente, min(fecha_cita) AS primera FROM visits GROUP BY 1)
SELECT v.id_sede, CAST(year(v.fecha_cita) AS INTEGER) AS anio, CAST(month(v.fecha_cita) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS num_citas,
       CAST(sum(CASE WHEN v.fecha_cita = f.primera THEN 1 ELSE 0 END) AS BIGINT) AS citas_primera_vez,
       CAST(sum(CASE WHEN v.fecha_cita = f.primera THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS proporcion_nuevos
FROM visits v JOIN f USING (id_cliente) GROUP BY ALL"""


def customer_churn_by_cohort(spark: SparkSession, root: str, dias: int = 365) -> DataFrame:
    """Per first-visit cohort (YYYY-MM): customers, those whose last visit is more than `dias`
    days before the latest visit date of the chain, and that churned share.

    Each customer is reduced to (first, last) visit dates in one aggregation; the chain's latest
    date is a single scalar.
    """
    v = visits(spark, root)
    latest = v.agg(F.max("fecha_cita")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "cohorte string, clientes bigint, perdidos bigint, proporcion_perdidos double")
    per = v.groupBy("id_cliente").agg(F.min("fecha_cita").alias("primera"), F.max("fecha_cita").alias("ultima"))
    lost = F.datediff(F.lit(latest).cast("date"), F.col("ultima")) > int(dias)
    out = per.groupBy(F.date_format("primera", "yyyy-MM").alias("cohorte")).agg(
        F.count(F.lit(1)).alias("clientes"), F.sum(lost.cast("bigint")).alias("perdidos")
    )
    return out.withColumn("proporcion_perdidos", (F.col("perdidos") / F.col("clientes")).cast("double"))


CUSTOMER_CHURN_BY_COHORT_SQL = f"""WITH {VISITS_SQL},
p AS (SELECT id_cliente, min(fecha_cita) AS primera, max(fecha_cita) AS ultima FROM visits GROUP BY 1),
r AS (SELECT max(fecha_cita) AS ref FROM visits)
SELECT strftime(primera, '%Y-%m') AS cohorte, CAST(count(*) AS BIGINT) AS clientes,
       CAST(sum(CASE WHEN date_diff('day', ultima, r.ref) > 365 THEN 1 ELSE 0 END) AS BIGINT) AS perdidos,
       CAST(sum(CASE WHEN date_diff('day', ultima, r.ref) > 365 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
         AS proporcion_perdidos
FROM p, r GROUP BY 1"""


def employee_weekly_hours(spark: SparkSession, root: str, limit_hours: float = 40.0) -> DataFrame:
    """Per employee and Monday-starting week: hours booked, overlaps merged, and hours above a limit.

    Appointments with the end after the start are merged per employee and day into
    blocks of overlapping time (a window over one employee-day, ordered by start), so
    double-booked time counts once. Salons do not matter; the employee need not exist in
    empleados.
    """
    cita = read_table(spark, root, "cita").select("id_cita", "id_emple", "fecha_cita", "hora_inicio", "hora_fin")
    a = distinct_appointments(cita, F.col("hora_fin") > F.col("hora_inicio"))
    # Sorted by day and summed by week below, so each task gets as many weeks of employees as it can hold.
    a = placed(a.withColumn("semana", F.date_trunc("week", "fecha_cita").cast("date")), "id_emple", "semana", tasks=tasks_for(cita))
    day = Window.partitionBy("id_emple", "semana", "fecha_cita").orderBy("hora_inicio", "hora_fin", "id_cita")
    reach = F.max("hora_fin").over(day.rowsBetween(Window.unboundedPreceding, -1))
    starts = a.withColumn("_new", F.when(reach.isNull() | (F.col("hora_inicio") > reach), 1).otherwise(0))
    blocks = starts.withColumn("_block", F.sum("_new").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    merged = blocks.groupBy("id_emple", "semana", "fecha_cita", "_block").agg(
        (F.max("hora_fin") - F.min("hora_inicio")).alias("_seconds")
    )
    weekly = merged.groupBy("id_emple", "semana").agg((F.sum("_seconds") / 3600.0).alias("horas_reservadas"))
    over = F.greatest(F.col("horas_reservadas") - F.lit(float(limit_hours)), F.lit(0.0))
    return weekly.select("id_emple", "semana", F.col("horas_reservadas").cast("double"),
                         over.cast("double").alias("horas_sobre_limite"))


EMPLOYEE_WEEKLY_HOURS_SQL = """WITH a AS (SELECT DISTINCT id_cita, id_emple, fecha_cita, hora_inicio, hora_fin FROM cita
           WHERE hora_fin > hora_inicio),
r AS (SELECT *, max(hora_fin) OVER (PARTITION BY id_emple, fecha_cita ORDER BY hora_inicio, hora_fin, id_cita
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM a),
b AS (SELECT *, sum(CASE WHEN reach IS NULL OR hora_inicio > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id_emple, fecha_cita ORDER BY hora_inicio, hora_fin, id_cita
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk FROM r),
m AS (SELECT id_emple, fecha_cita, max(hora_fin) - min(hora_inicio) AS s FROM b GROUP BY id_emple, fecha_cita, blk),
w AS (SELECT id_emple, CAST(date_trunc('week', fecha_cita) AS DATE) AS semana, sum(s) / 3600.0 AS h FROM m GROUP BY ALL)
SELECT id_emple, semana, CAST(h AS DOUBLE) AS horas_reservadas, CAST(greatest(h - 40.0, 0.0) AS DOUBLE) AS horas_sobre_limite
FROM w"""
