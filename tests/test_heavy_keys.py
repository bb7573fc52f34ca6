"""With no table small enough to broadcast, one customer with many appointments must not fill a task."""

import pytest
from pyspark.sql import functions as F

from tijera.operators import joins
from tijera.plans import analytics, reports
from tijera.plans.visits import visits_of
from tijera.sources.tables import read_table

CUSTOMER_JOBS = [
    "customer_spend", "longest_visit_per_customer", "top_spenders_by_salon", "monthly_cohort_retention", "lapsed_customers",
    "customer_lifetime_summary", "customer_revisit_interval", "salon_new_customer_share", "customer_churn_by_cohort",
    "salon_monthly_revenue", "customer_age_band_spend",
]


@pytest.fixture()
def nothing_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", -1)
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", CUSTOMER_JOBS)
def test_same_results(spark, sf001, compare, nothing_small, name):
    module = reports if hasattr(reports, name) else analytics
    compare(getattr(module, name)(spark, sf001), sf001, getattr(module, f"{name.upper()}_SQL"))


def test_heavy_customer_is_spread(spark, sf001, nothing_small):
    cita = read_table(spark, sf001, "cita").withColumn("id_cliente", F.when(F.col("id_cita") % 2 == 0, 1).otherwise(F.col("id_cliente")))
    visits = visits_of(cita, read_table(spark, sf001, "sede_pelu"), read_table(spark, sf001, "clientes"))
    assert visits.count() == cita.select("id_cita").distinct().count()
    shares = [r["count"] for r in visits.where("id_cliente = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) == 8 and max(shares) < 2 * sum(shares) / 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_facts_meet_every_row(spark, how):
    rows = [(k, i) for i, k in enumerate([1] * 5000 + [None] * 50 + list(range(2, 4000)) + [-1])]
    df = spark.createDataFrame(rows, "k long, v long").repartition(8)
    counts = df.where("k > 0").groupBy("k").agg(F.count("*").alias("n"), F.max(F.when(F.col("k") > 5, F.col("v"))).alias("top")).checkpoint()
    found = joins.attach_facts(df, counts, "k", how=how)
    expected = df.join(counts, "k", how).select("k", "v", "n", "top")
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
