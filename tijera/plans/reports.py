"""The chain's eight standing reports and four that answer their titles' questions.

Each report is a function of the visits frame (see :mod:`tijera.plans.visits`) plus
dimension tables, so it runs over the operational tables or over a loaded warehouse.
Top-1-per-group answers use a single aggregation of ``max(struct(measure, -tiebreak))``:
a hash aggregate with map-side partial aggregation, so a hot salon or month is reduced
before the shuffle and no window sort is needed. Top-k uses ``row_number() <= k``, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle.

Every ``*_SQL`` constant states the same report in DuckDB SQL over the operational tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tijera.functions.timeofday import hms
from tijera.operators.joins import keep_known, lookup
from tijera.operators.placement import placed, tasks_for
from tijera.plans.visits import VISITS_SQL, duration, in_years, month_of, only_years, visits, year_of
from tijera.sources.tables import read_table


def _best(df: DataFrame, group: Sequence[str], measure: str, tiebreak: str) -> DataFrame:
    """Per group, the row with the largest `measure`; ties go to the smallest `tiebreak`."""
    picked = df.groupBy(*group).agg(
        F.max(F.struct(F.col(measure), (-F.col(tiebreak)).alias("neg"))).alias("best")
    )
    return picked.select(
        *group,
        F.col("best." + measure).alias(measure),
        (-F.col("best.neg")).alias(tiebreak),
    )


def _top_k(df: DataFrame, group: Sequence[str], measure: str, tiebreak: str, k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(tiebreak).asc())
    return df.withColumn("puesto", F.row_number().over(w).cast("int")).where(F.col("puesto") <= int(k))


# ---------------------------------------------------------------- peak_slot_by_salon


def peak_slot_by_salon_of(v: DataFrame) -> DataFrame:
    # The salon's municipality rides along as a group key: it is fixed by id_sede, so no
    # second join to the salon table is needed.
    counts = v.groupBy("id_sede", "comuna_pelu", "hora_inicio").agg(F.count(F.lit(1)).alias("num_citas"))
    best = _best(counts, ["id_sede", "comuna_pelu"], "num_citas", "hora_inicio")
    return best.select(
        "id_sede", hms(F.col("hora_inicio")).alias("horario_pick"), "comuna_pelu", "num_citas"
    ).orderBy("id_sede")


def peak_slot_by_salon(spark: SparkSession, root: str) -> DataFrame:
    """For each salon, the start time with the most visits over all dates (earliest wins ties)."""
    return peak_slot_by_salon_of(visits(spark, root))


PEAK_SLOT_BY_SALON_SQL = f"""WITH {VISITS_SQL},
slots AS (SELECT id_sede, comuna_pelu, hora_inicio, count(*) AS n FROM visits GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id_sede ORDER BY n DESC, hora_inicio) AS rn FROM slots)
SELECT id_sede,
       printf('%02d:%02d:%02d', hora_inicio // 3600, (hora_inicio % 3600) // 60, hora_inicio % 60) AS horario_pick,
       comuna_pelu, CAST(n AS BIGINT) AS num_citas
FROM ranked WHERE rn = 1 ORDER BY id_sede"""


# ---------------------------------------------------------------- customer_spend


def customer_spend_of(v: DataFrame) -> DataFrame:
    # Visits already carry the customer's current municipality from clientes.
    sums = v.groupBy("id_cliente", "comuna_cliente", "comuna_pelu").agg(F.sum("total").alias("total_gasto"))
    return sums.select("id_cliente", "comuna_cliente", "comuna_pelu", "total_gasto").orderBy(
        F.col("total_gasto").desc()
    )


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total spend per customer and salon municipality, with the customer's municipality."""
    return customer_spend_of(visits(spark, root))


CUSTOMER_SPEND_SQL = f"""WITH {VISITS_SQL}
SELECT id_cliente, comuna_cliente, comuna_pelu, CAST(sum(total) AS DECIMAL(29,2)) AS total_gasto
FROM visits GROUP BY id_cliente, comuna_cliente, comuna_pelu ORDER BY total_gasto DESC"""


# ---------------------------------------------------------------- employee_monthly_revenue


def employee_monthly_revenue_of(v: DataFrame, empleados: DataFrame, year: int = 2023) -> DataFrame:
    in_year = keep_known(only_years(v, [year]), empleados, "id_emple")
    sums = in_year.groupBy("id_emple", "comuna_pelu", month_of(F.col("fecha_cita")).alias("mes")).agg(
        F.sum("total").alias("total_ganado")
    )
    out = lookup(sums, empleados, "id_emple", "nombre_emple")
    return out.select("id_emple", "nombre_emple", "comuna_pelu", "mes", "total_ganado").orderBy(
        F.col("total_ganado").desc()
    )


def employee_monthly_revenue(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Appointment revenue per employee, salon municipality and month of one year."""
    v = visits(spark, root, in_years(F.col("fecha_cita"), [year]))
    return employee_monthly_revenue_of(v, read_table(spark, root, "empleados"), year)


EMPLOYEE_MONTHLY_REVENUE_SQL = f"""WITH {VISITS_SQL}
SELECT v.id_emple, e.nombre_emple, v.comuna_pelu, CAST(month(v.fecha_cita) AS INTEGER) AS mes,
       CAST(sum(v.total) AS DECIMAL(29,2)) AS total_ganado
FROM visits v JOIN empleados e ON e.id_emple = v.id_emple
WHERE year(v.fecha_cita) = 2023
GROUP BY ALL ORDER BY total_ganado DESC"""


# ---------------------------------------------------------------- customers_by_salon_visit


def customers_by_salon_visit_of(
    v: DataFrame, clientes: DataFrame, servicio: DataFrame, sex: str = "M", ids: Sequence[int] = (1, 3)
) -> DataFrame:
    matching = keep_known(
        v.where(F.col("id_sede").isin(list(ids))).select("id_sede", "id_cliente"),
        servicio, "id_sede", "id_serv",
    ).select("id_cliente")
    people = clientes.where(F.col("sexo") == F.lit(sex)).select("id_cliente", "nombre_cliente", "apellido_cliente")
    return people.join(matching, "id_cliente", "left_semi")


def customers_by_salon_visit(spark: SparkSession, root: str, sex: str = "M", ids: Sequence[int] = (1, 3)) -> DataFrame:
    """Customers of one sex who visited a salon whose id is listed and equals a service id."""
    v = visits(spark, root, F.col("id_sede").isin(list(ids)))
    return customers_by_salon_visit_of(v, read_table(spark, root, "clientes"), read_table(spark, root, "servicio"), sex, ids)


CUSTOMERS_BY_SALON_VISIT_SQL = f"""WITH {VISITS_SQL}
SELECT k.id_cliente, k.nombre_cliente, k.apellido_cliente FROM clientes k
WHERE k.sexo = 'M' AND EXISTS (
    SELECT 1 FROM visits v JOIN servicio s ON s.id_serv = v.id_sede
    WHERE v.id_cliente = k.id_cliente AND v.id_sede IN (1, 3))"""


# ---------------------------------------------------------------- peak_slot_by_salon_month


def peak_slot_by_salon_month_of(v: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    sel = only_years(v, years)
    counts = sel.groupBy(
        "id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes"), "hora_inicio"
    ).agg(F.count(F.lit(1)).alias("num_citas"))
    best = _best(counts, ["id_sede", "anio", "mes"], "num_citas", "hora_inicio")
    return best.select(
        "id_sede", "anio", "mes", hms(F.col("hora_inicio")).alias("hora_inicio"), "num_citas"
    ).orderBy("id_sede", "anio", "mes")


def peak_slot_by_salon_month(spark: SparkSession, root: str, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """The busiest start time of each salon in each month of the chosen years."""
    return peak_slot_by_salon_month_of(visits(spark, root, in_years(F.col("fecha_cita"), years)), years)


PEAK_SLOT_BY_SALON_MONTH_SQL = f"""WITH {VISITS_SQL},
slots AS (SELECT id_sede, CAST(year(fecha_cita) AS INTEGER) AS anio, CAST(month(fecha_cita) AS INTEGER) AS mes,
                 hora_inicio, count(*) AS n
          FROM visits WHERE year(fecha_cita) IN (2019, 2020) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id_sede, anio, mes ORDER BY n DESC, hora_inicio) AS rn FROM slots)
SELECT id_sede, anio, mes,
       printf('%02d:%02d:%02d', hora_inicio // 3600, (hora_inicio % 3600) // 60, hora_inicio % 60) AS hora_inicio,
       CAST(n AS BIGINT) AS num_citas
FROM ranked WHERE rn = 1 ORDER BY id_sede, anio, mes"""


# ---------------------------------------------------------------- longest_visit_per_customer


def longest_visit_per_customer_of(v: DataFrame) -> DataFrame:
    return (
        v.groupBy("id_cliente", "id_sede", month_of(F.col("fecha_cita")).alias("mes"))
        .agg(F.max(duration(v)).alias("duracion_maxima"))
        .orderBy("id_sede", "mes")
    )


def longest_visit_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Longest visit in seconds per customer, salon and month number, years pooled."""
    return longest_visit_per_customer_of(visits(spark, root))


LONGEST_VISIT_PER_CUSTOMER_SQL = f"""WITH {VISITS_SQL}
SELECT id_cliente, id_sede, CAST(month(fecha_cita) AS INTEGER) AS mes,
       CAST(max(hora_fin - hora_inicio) AS INTEGER) AS duracion_maxima
FROM visits GROUP BY ALL ORDER BY id_sede, mes"""


# ---------------------------------------------------------------- busiest_employee_by_month


def busiest_employee_by_month_of(v: DataFrame, year: int = 2019) -> DataFrame:
    sel = only_years(v, [year])
    counts = sel.groupBy(month_of(F.col("fecha_cita")).alias("mes"), "id_emple").agg(
        F.count(F.lit(1)).alias("num_citas")
    )
    best = _best(counts, ["mes"], "num_citas", "id_emple")
    return best.select("id_emple", "mes", "num_citas").orderBy("mes")


def busiest_employee_by_month(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """The employee with the most visits in each month of one year (lowest id wins ties)."""
    return busiest_employee_by_month_of(visits(spark, root, in_years(F.col("fecha_cita"), [year])), year)


BUSIEST_EMPLOYEE_BY_MONTH_SQL = f"""WITH {VISITS_SQL},
c AS (SELECT CAST(month(fecha_cita) AS INTEGER) AS mes, id_emple, count(*) AS n
      FROM visits WHERE year(fecha_cita) = 2019 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY mes ORDER BY n DESC, id_emple) AS rn FROM c)
SELECT id_emple, mes, CAST(n AS BIGINT) AS num_citas FROM r WHERE rn = 1 ORDER BY mes"""


# ---------------------------------------------------------------- municipality_coverage


def municipality_coverage_of(v: DataFrame, clientes: DataFrame) -> DataFrame:
    salons = (
        v.select("id_sede", "comuna_pelu").distinct()
        .groupBy(F.col("comuna_pelu").alias("comuna"))
        .agg(F.count(F.lit(1)).alias("cantidad_peluquerias"))
    )
    residents = clientes.groupBy(F.col("comuna_cliente").alias("comuna")).agg(
        F.count_distinct("id_cliente").alias("cantidad_clientes_residentes")
    )
    both = salons.join(residents, "comuna", "full")
    return both.select(
        "comuna",
        F.coalesce("cantidad_peluquerias", F.lit(0)).cast("bigint").alias("cantidad_peluquerias"),
        F.coalesce("cantidad_clientes_residentes", F.lit(0)).cast("bigint").alias("cantidad_clientes_residentes"),
    ).orderBy("comuna")


def municipality_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality, salons with visits and resident customers (0 when a side is missing)."""
    return municipality_coverage_of(visits(spark, root), read_table(spark, root, "clientes"))


MUNICIPALITY_COVERAGE_SQL = f"""WITH {VISITS_SQL},
s AS (SELECT comuna_pelu AS comuna, count(DISTINCT id_sede) AS n FROM visits GROUP BY 1),
c AS (SELECT comuna_cliente AS comuna, count(DISTINCT id_cliente) AS n FROM clientes GROUP BY 1)
SELECT coalesce(s.comuna, c.comuna) AS comuna,
       CAST(coalesce(s.n, 0) AS BIGINT) AS cantidad_peluquerias,
       CAST(coalesce(c.n, 0) AS BIGINT) AS cantidad_clientes_residentes
FROM s FULL OUTER JOIN c ON s.comuna = c.comuna ORDER BY 1"""


# ---------------------------------------------------------------- top_spenders_by_salon


def top_spenders_by_salon_of(v: DataFrame, k: int = 1) -> DataFrame:
    sums = v.groupBy("id_sede", "comuna_pelu", "id_cliente", "comuna_cliente").agg(F.sum("total").alias("total_gasto"))
    top = _top_k(sums, ["id_sede"], "total_gasto", "id_cliente", k)
    return top.select("id_sede", "id_cliente", "comuna_cliente", "comuna_pelu", "total_gasto", "puesto").orderBy(
        "id_sede", "puesto"
    )


def top_spenders_by_salon(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The k customers who spent most at each salon (lowest id wins ties)."""
    return top_spenders_by_salon_of(visits(spark, root), k)


TOP_SPENDERS_BY_SALON_SQL = f"""WITH {VISITS_SQL},
s AS (SELECT id_sede, id_cliente, comuna_cliente, comuna_pelu, sum(total) AS t FROM visits GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_sede ORDER BY t DESC, id_cliente) AS rn FROM s)
SELECT id_sede, id_cliente, comuna_cliente, comuna_pelu, CAST(t AS DECIMAL(29,2)) AS total_gasto,
       CAST(rn AS INTEGER) AS puesto
FROM r WHERE rn <= 1 ORDER BY id_sede, puesto"""


# ---------------------------------------------------------------- top_earners_by_salon_month


def top_earners_by_salon_month_of(v: DataFrame, empleados: DataFrame, year: int = 2023, k: int = 1) -> DataFrame:
    sel = keep_known(only_years(v, [year]), empleados, "id_emple")
    sums = sel.groupBy("id_sede", month_of(F.col("fecha_cita")).alias("mes"), "id_emple").agg(
        F.sum("total").alias("total_ganado")
    )
    top = lookup(_top_k(sums, ["id_sede", "mes"], "total_ganado", "id_emple", k), empleados, "id_emple", "nombre_emple")
    return top.select("id_sede", "mes", "id_emple", "nombre_emple", "total_ganado", "puesto").orderBy(
        "id_sede", "mes", "puesto"
    )


def top_earners_by_salon_month(spark: SparkSession, root: str, year: int = 2023, k: int = 1) -> DataFrame:
    """The k employees with most appointment revenue per salon and month of one year."""
    v = visits(spark, root, in_years(F.col("fecha_cita"), [year]))
    return top_earners_by_salon_month_of(v, read_table(spark, root, "empleados"), year, k)


TOP_EARNERS_BY_SALON_MONTH_SQL = f"""WITH {VISITS_SQL},
s AS (SELECT v.id_sede, CAST(month(v.fecha_cita) AS INTEGER) AS mes, v.id_emple, e.nombre_emple, sum(v.total) AS t
      FROM visits v JOIN empleados e ON e.id_emple = v.id_emple
      WHERE year(v.fecha_cita) = 2023 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_sede, mes ORDER BY t DESC, id_emple) AS rn FROM s)
SELECT id_sede, mes, id_emple, nombre_emple, CAST(t AS DECIMAL(29,2)) AS total_ganado, CAST(rn AS INTEGER) AS puesto
FROM r WHERE rn <= 1 ORDER BY id_sede, mes, puesto"""


# ---------------------------------------------------------------- customers_with_all_services


def _booked_services(v: DataFrame, detalle: DataFrame, ids: Sequence[int], tasks: int | None = None) -> DataFrame:
    """Distinct (visit, customer, service) for the listed services."""
    lines = detalle.where(F.col("id_serv").isin(list(ids))).select("id_cita", "id_serv")
    lines = placed(lines, "id_cita", tasks=tasks or tasks_for(detalle)).distinct()
    return lines.join(v.select("id_cita", "id_cliente"), "id_cita")


def customers_with_all_services_of(
    v: DataFrame, detalle: DataFrame, clientes: DataFrame, sex: str = "M", ids: Sequence[int] = (1, 3),
    same_visit: bool = False, tasks: int | None = None,
) -> DataFrame:
    wanted = len(set(ids))
    booked = _booked_services(v, detalle, ids, tasks)
    grain = ["id_cita", "id_cliente"] if same_visit else ["id_cliente"]
    covered = (
        booked.groupBy(*grain).agg(F.count_distinct("id_serv").alias("n"))
        .where(F.col("n") == wanted).select("id_cliente")
    )
    people = clientes.where(F.col("sexo") == F.lit(sex)).select("id_cliente", "nombre_cliente", "apellido_cliente")
    return people.join(covered, "id_cliente", "left_semi")


def customers_with_all_services(spark: SparkSession, root: str, sex: str = "M", ids: Sequence[int] = (1, 3)) -> DataFrame:
    """Customers of one sex who received every listed service, over any of their visits."""
    detalle = read_table(spark, root, "cita_detalle")
    tasks = tasks_for(read_table(spark, root, "cita"), detalle)
    return customers_with_all_services_of(
        visits(spark, root, tasks=tasks), detalle, read_table(spark, root, "clientes"), sex, ids, tasks=tasks
    )


def customers_with_all_services_same_visit(
    spark: SparkSession, root: str, sex: str = "M", ids: Sequence[int] = (1, 3)
) -> DataFrame:
    """Customers of one sex who received every listed service within one visit."""
    detalle = read_table(spark, root, "cita_detalle")
    tasks = tasks_for(read_table(spark, root, "cita"), detalle)
    return customers_with_all_services_of(
        visits(spark, root, tasks=tasks), detalle, read_table(spark, root, "clientes"), sex, ids, same_visit=True, tasks=tasks
    )


CUSTOMERS_WITH_ALL_SERVICES_SQL = f"""WITH {VISITS_SQL},
b AS (SELECT DISTINCT v.id_cliente, d.id_serv FROM visits v JOIN cita_detalle d ON d.id_cita = v.id_cita
      WHERE d.id_serv IN (1, 3))
SELECT k.id_cliente, k.nombre_cliente, k.apellido_cliente FROM clientes k
WHERE k.sexo = 'M' AND k.id_cliente IN (SELECT id_cliente FROM b GROUP BY 1 HAVING count(*) = 2)"""

CUSTOMERS_WITH_ALL_SERVICES_SAME_VISIT_SQL = f"""WITH {VISITS_SQL},
b AS (SELECT DISTINCT v.id_cita, v.id_cliente, d.id_serv FROM visits v JOIN cita_detalle d ON d.id_cita = v.id_cita
      WHERE d.id_serv IN (1, 3))
SELECT k.id_cliente, k.nombre_cliente, k.apellido_cliente FROM clientes k
WHERE k.sexo = 'M' AND k.id_cliente IN (SELECT id_cliente FROM b GROUP BY id_cita, id_cliente HAVING count(*) = 2)"""


# ---------------------------------------------------------------- longest_visit_by_salon_month


def longest_visit_by_salon_month_of(v: DataFrame) -> DataFrame:
    d = v.select(
        "id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes"),
        "id_cliente", duration(v).alias("duracion_maxima"),
    )
    best = _best(d, ["id_sede", "anio", "mes"], "duracion_maxima", "id_cliente")
    return best.select("id_sede", "anio", "mes", "id_cliente", "duracion_maxima").orderBy("id_sede", "anio", "mes")


def longest_visit_by_salon_month(spark: SparkSession, root: str) -> DataFrame:
    """The customer with the longest visit in each salon, year and month (lower id wins ties)."""
    return longest_visit_by_salon_month_of(visits(spark, root))


LONGEST_VISIT_BY_SALON_MONTH_SQL = f"""WITH {VISITS_SQL},
r AS (SELECT id_sede, CAST(year(fecha_cita) AS INTEGER) AS anio, CAST(month(fecha_cita) AS INTEGER) AS mes,
             id_cliente, CAST(hora_fin - hora_inicio AS INTEGER) AS d,
             row_number() OVER (PARTITION BY id_sede, year(fecha_cita), month(fecha_cita)
                                ORDER BY hora_fin - hora_inicio DESC, id_cliente) AS rn
      FROM visits)
SELECT id_sede, anio, mes, id_cliente, d AS duracion_maxima FROM r WHERE rn = 1 ORDER BY id_sede, anio, mes"""


# The eight standing reports, by name, as the export runs them with their defaults.
STANDING_REPORTS = (
    "peak_slot_by_salon",
    "customer_spend",
    "employee_monthly_revenue",
    "customers_by_salon_visit",
    "peak_slot_by_salon_month",
    "longest_visit_per_customer",
    "busiest_employee_by_month",
    "municipality_coverage",
)


def standing_report(
    spark: SparkSession, root: str, name: str, v: DataFrame | None = None, dims: dict[str, str] | None = None
) -> DataFrame:
    """One of the eight standing reports with its default parameters.

    `v` may be visits already materialised by the caller; otherwise they are built from
    the tables under `root`. `dims` renames the customer, staff and service tables, so the
    same reports run over a warehouse's dimensions. Year and salon filters apply to `v`.
    """
    dims = dims or {}

    def table(t: str) -> DataFrame:
        return read_table(spark, root, dims.get(t, t))

    v = visits(spark, root) if v is None else v
    if name == "peak_slot_by_salon":
        return peak_slot_by_salon_of(v)
    if name == "customer_spend":
        return customer_spend_of(v)
    if name == "employee_monthly_revenue":
        return employee_monthly_revenue_of(v, table("empleados"))
    if name == "customers_by_salon_visit":
        return customers_by_salon_visit_of(v, table("clientes"), table("servicio"))
    if name == "peak_slot_by_salon_month":
        return peak_slot_by_salon_month_of(v)
    if name == "longest_visit_per_customer":
        return longest_visit_per_customer_of(v)
    if name == "busiest_employee_by_month":
        return busiest_employee_by_month_of(v)
    if name == "municipality_coverage":
        return municipality_coverage_of(v, table("clientes"))
    raise ValueError(f"unknown report {name!r}")


WAREHOUSE_DIMENSIONS = {"clientes": "dimclientes", "empleados": "dimempleados", "servicio": "dimservicios"}


def warehouse_report(spark: SparkSession, wh_root: str, name: str) -> DataFrame:
    """A standing report over a loaded warehouse: the fact table holds the visits.

    The fact carries each visit's municipalities as they were when it was loaded, and the
    dimensions keep customers as first loaded, so after a customer moves these answers
    can differ from the same report over the operational tables.
    """
    fact = read_table(spark, wh_root, "factcitas")
    return standing_report(spark, wh_root, name, fact, WAREHOUSE_DIMENSIONS)
