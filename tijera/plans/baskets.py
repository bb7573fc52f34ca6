"""What customers book together: services per visit, and sets of services that often meet in one visit."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.operators.joins import keep_known, lookup
from tijera.plans.visits import VISITS_SQL, month_of, visits, year_of
from tijera.sources.tables import checkpoint_base, read_table


def booked_services(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id_cita, id_serv): the known services that each appointment's lines name."""
    lines = read_table(spark, root, "cita_detalle").select("id_cita", "id_serv")
    return keep_known(lines, read_table(spark, root, "servicio"), "id_serv").distinct()


def services_booked_together(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more services that at least `min_share` of all visits book in full.

    `lift` compares a set's share of the visits with the product of its single services' shares. The sets are mined
    with parallel FP-growth, which never lists the sets that are too rare.
    """
    checkpoint_base(spark)
    attended = visits(spark, root).select("id_cita").checkpoint()
    total = attended.count()
    baskets = booked_services(spark, root).join(attended, "id_cita").groupBy("id_cita").agg(F.collect_list("id_serv").alias("items"))
    baskets = baskets.select("items").checkpoint()
    held = baskets.count()
    # The exact number of visits that makes the share; half a visit less keeps it clear of rounding.
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    if least > held:
        return spark.createDataFrame([], "servicios array<bigint>, citas bigint, proporcion double, lift double")
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / held).fit(baskets).freqItemsets
    found = found.select(F.array_sort("items").alias("servicios"), F.col("freq").alias("citas"), (F.col("freq") / F.lit(total)).alias("proporcion")).checkpoint()
    single = found.where(F.size("servicios") == 1).select(F.col("servicios")[0].alias("id_serv"), F.col("proporcion").alias("_share"))
    members = found.where(F.size("servicios") > 1).withColumn("id_serv", F.explode("servicios"))
    sets = lookup(members, single, "id_serv", "_share").groupBy("servicios").agg(
        F.first("citas").alias("citas"), F.first("proporcion").alias("proporcion"), F.product("_share").alias("_chance"))
    return sets.select("servicios", "citas", "proporcion", (F.col("proporcion") / F.col("_chance")).alias("lift"))


def service_mix_by_salon_month(spark: SparkSession, root: str) -> DataFrame:
    """Per salon, month and service: the visits that book it, and their share of all the salon's visits that month."""
    month = ["id_sede", "anio", "mes"]
    attended = visits(spark, root).select("id_cita", "id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes"))
    whole = attended.groupBy(*month).agg(F.count("*").alias("citas_mes"))
    booked = booked_services(spark, root).join(attended, "id_cita").groupBy(*month, "id_serv").agg(F.count("*").alias("citas"))
    mix = lookup(booked.join(whole, month), read_table(spark, root, "servicio"), "id_serv", "tipo_serv")
    return mix.select(*month, "id_serv", "tipo_serv", "citas", "citas_mes", (F.col("citas") / F.col("citas_mes")).alias("proporcion"))


_BOOKED_SQL = """booked AS (SELECT DISTINCT v.id_cita, v.id_sede, v.fecha_cita, d.id_serv, s.tipo_serv FROM visits v
           JOIN cita_detalle d ON d.id_cita = v.id_cita JOIN servicio s ON s.id_serv = d.id_serv)"""

# Lists every subset of every visit's services, as the bits of a running number.
SERVICES_BOOKED_TOGETHER_SQL = f"""WITH {VISITS_SQL}, {_BOOKED_SQL},
n AS (SELECT count(*) AS total FROM visits),
b AS (SELECT l, count(*) AS held FROM (SELECT list(id_serv ORDER BY id_serv) AS l FROM booked GROUP BY id_cita) GROUP BY l),
m AS (SELECT l, held, unnest(range(1, CAST(1 << len(l) AS BIGINT))) AS bits FROM b),
s AS (SELECT list_filter(l, lambda x, i: (bits >> (i - 1)) & 1 = 1) AS servicios, sum(held) AS citas FROM m GROUP BY 1),
f AS (SELECT servicios, citas, citas / total AS proporcion FROM s, n WHERE citas * 1000 >= total),
e AS (SELECT servicios, unnest(servicios) AS id_serv FROM f WHERE len(servicios) > 1),
p AS (SELECT e.servicios, product(o.proporcion) AS chance FROM e JOIN f o ON o.servicios = [e.id_serv] GROUP BY 1)
SELECT servicios, CAST(citas AS BIGINT) AS citas, proporcion, proporcion / chance AS lift FROM f JOIN p USING (servicios)"""

SERVICE_MIX_BY_SALON_MONTH_SQL = f"""WITH {VISITS_SQL}, {_BOOKED_SQL},
w AS (SELECT id_sede, year(fecha_cita) AS anio, month(fecha_cita) AS mes, count(*) AS citas_mes FROM visits GROUP BY ALL),
b AS (SELECT id_sede, year(fecha_cita) AS anio, month(fecha_cita) AS mes, id_serv, tipo_serv, count(*) AS citas FROM booked GROUP BY ALL)
SELECT id_sede, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes, id_serv, tipo_serv, citas, citas_mes,
       citas / citas_mes AS proporcion
FROM b JOIN w USING (id_sede, anio, mes)"""
