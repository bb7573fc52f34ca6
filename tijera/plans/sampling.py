"""Approximate answers and samples over the appointment table.

Sketches bound memory per group whatever the data size: HyperLogLog++ for distinct
customers, Greenwald-Khanna style quantile summaries for durations, Misra-Gries for
the heaviest customers. The stratified sample is exact.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tijera.operators.heavy_hitters import misra_gries
from tijera.operators.joins import BROADCAST_LIMIT, estimated_bytes, small
from tijera.plans.visits import APPOINTMENT_COLUMNS, distinct_appointments, month_of, visits, year_of
from tijera.sources.tables import read_table


# Registers of each distinct-count sketch, as a power of two: small groups are counted exactly, large ones within 1-2%.
SKETCH_SIZE = 14


def approx_distinct_customers_by_salon_month(spark: SparkSession, root: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct customers of each salon per month, within 5% relative error, from one sketch per group."""
    v = visits(spark, root).select(
        "id_sede", year_of(F.col("fecha_cita")).alias("anio"), month_of(F.col("fecha_cita")).alias("mes"), "id_cliente"
    )
    sketched = v.groupBy("id_sede", "anio", "mes").agg(F.hll_sketch_agg("id_cliente", size).alias("s"))
    return sketched.select("id_sede", "anio", "mes", F.hll_sketch_estimate("s").cast("double").alias("clientes_estimados"))


def approx_visit_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of appointment length per salon (rank error 1/accuracy)."""
    a = distinct_appointments(
        read_table(spark, root, "cita").select("id_cita", "id_sede", "hora_inicio", "hora_fin"),
        F.col("hora_fin") > F.col("hora_inicio"),
    )
    d = a.select("id_sede", (F.col("hora_fin") - F.col("hora_inicio")).alias("d"))
    out = d.groupBy("id_sede").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q")
    )
    return out.select("id_sede", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_top_customers(spark: SparkSession, root: str, phi: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Customers holding more than a share `phi` of all appointments, with under-estimated counts.

    Reports every customer whose estimate reaches (phi - error) x N; since estimates are
    at most `error` x N low and never high, every customer above phi is reported and
    none below phi - error is.
    """
    a = distinct_appointments(read_table(spark, root, "cita").select("id_cita", "id_cliente"))
    est = misra_gries(a, "id_cliente", error)
    keep = est.where(F.col("estimate") >= (F.lit(phi) - F.lit(error)) * F.col("total"))
    return keep.select("id_cliente", F.col("estimate").cast("double").alias("citas_estimadas"))


# Rows per hash bucket aimed for: a salon of n appointments gets about n / 256 buckets.
ROWS_PER_BUCKET = 256
_HASH_BITS = 62


def stratified_appointment_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Exactly ceil(fraction x n) appointments of each salon, uniformly without replacement.

    Each appointment gets a uniform hash of (seed, id_cita); a salon's sample is its
    ceil(fraction x n) smallest hashes. To avoid ranking a whole busy salon in one task,
    hashes are bucketed by their top bits, with more bits for bigger salons (about
    ROWS_PER_BUCKET rows per bucket). A histogram per salon locates the bucket where the
    sample size is reached; rows below it are taken whole and only that bucket is ranked.
    """
    a = distinct_appointments(read_table(spark, root, "cita").select(*APPOINTMENT_COLUMNS))
    # What is known of each salon has as many rows as there are salons, so their table tells whether it is small.
    salons = estimated_bytes(read_table(spark, root, "sede_pelu"))
    near = F.broadcast if salons is not None and salons <= BROADCAST_LIMIT else small
    sizes = a.groupBy("id_sede").agg(F.count(F.lit(1)).alias("_n"))
    bits = F.least(F.lit(30), F.greatest(F.lit(0), F.ceil(F.log2(F.col("_n") / ROWS_PER_BUCKET)))).cast("int")
    sizes = sizes.withColumn("_bits", bits)
    h = F.pmod(F.xxhash64(F.lit(int(seed)).cast("bigint"), F.col("id_cita")), F.lit(1 << _HASH_BITS))
    a = a.join(near(sizes), "id_sede").withColumn("_h", h)
    a = a.withColumn("_b", F.expr(f"shiftright(_h, {_HASH_BITS} - _bits)"))
    hist = a.groupBy("id_sede", "_b", "_n").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("id_sede").orderBy("_b")
    hist = hist.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    frac = F.lit(decimal.Decimal(str(fraction))).cast("decimal(38,18)")
    hist = hist.withColumn("_k", F.ceil(frac * F.col("_n")).cast("bigint"))
    boundary = hist.where((F.col("_upto") - F.col("_c") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))).select(
        "id_sede", F.col("_b").alias("_bb"), (F.col("_k") - (F.col("_upto") - F.col("_c"))).alias("_need")
    )
    placed = a.join(near(boundary), "id_sede")
    whole = placed.where(F.col("_b") < F.col("_bb"))
    edge = placed.where(F.col("_b") == F.col("_bb"))
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy("id_sede").orderBy("_h", "id_cita")))
    edge = ranked.where(F.col("_r") <= F.col("_need"))
    return whole.select(*APPOINTMENT_COLUMNS).unionByName(edge.select(*APPOINTMENT_COLUMNS))
