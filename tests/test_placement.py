"""Aggregations that keep nearly every row run in tasks whose share does not grow with the table."""

import re

import pytest

from tijera.operators import components, joins, placement
from tijera.plans import analytics, quality, reports, sampling

JOBS = {
    "id_cita": [
        analytics.salon_concurrency_peak, analytics.customer_revisit_interval, analytics.monthly_cohort_retention,
        analytics.cross_municipality_visits, analytics.customer_churn_by_cohort, analytics.service_demand_by_month,
        reports.top_spenders_by_salon, reports.customer_spend, reports.customers_with_all_services_same_visit,
        sampling.stratified_appointment_sample, quality.foreign_key_audit,
    ],
    "id_emple": [analytics.employee_weekly_hours],
}


@pytest.mark.parametrize(("key", "job"), [(k, j) for k, jobs in JOBS.items() for j in jobs], ids=lambda x: getattr(x, "__name__", x))
def test_tasks_follow_the_size_of_the_table(spark, sf001, monkeypatch, key, job):
    def tasks():
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        return max(map(int, re.findall(rf"hashpartitioning\({key}#\d+L?(?:, \w+#\d+)*, (\d+)\), REPARTITION_BY_NUM", plan)), default=0)

    monkeypatch.setattr(placement, "TASK_BYTES", 1000)
    many = tasks()
    monkeypatch.setattr(placement, "TASK_BYTES", 2000)
    assert many > 8 and abs(many - 2 * tasks()) <= 2


def test_copies_and_facts_meet_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", -1)
    rows = [(i, 1 if i % 2 else i, f"v{i}") for i in range(400)]
    df = spark.createDataFrame(rows + rows[::3], "id long, who long, v string").repartition(8)
    people = spark.createDataFrame([(i, f"p{i}") for i in range(300)], "who long, name string")
    found = placement.distinct_with_facts(df, "id", people, "who", "name")
    assert sorted(map(tuple, found.collect())) == [(i, who, v, f"p{who}") for i, who, v in rows if who < 300]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # the rows, and the people


def test_identity_keys_are_placed_once(spark, sf001, monkeypatch):
    plans = []

    def kept_plan(links, a="a", b="b"):
        plans.append(links._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return links.select(a, links[b].alias("label"))

    monkeypatch.setattr(placement, "TASK_BYTES", 1000)
    monkeypatch.setattr(components, "connected_components", kept_plan)
    quality.customer_identity_clusters(spark, sf001)
    sides = re.findall(r"Exchange hashpartitioning\(gkey#\d+, (\d+)\), (\w+)", plans[0])
    assert len(sides) == 2 and len(set(sides)) == 1 and int(sides[0][0]) > 8 and sides[0][1] == "REPARTITION_BY_NUM"


def test_few_links_are_stored_in_few_parts(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (41, 30)], "a long, b long")
        found = components.connected_components(links)
        assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(21)] + [(30, 30), (40, 30), (41, 30)]
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


# Jobs that go on with nearly every row after repeated ones are removed.
LATER_STEPS = [analytics.employee_weekly_hours, analytics.salon_concurrency_peak, analytics.customer_revisit_interval]


@pytest.mark.parametrize("job", LATER_STEPS, ids=lambda x: x.__name__)
def test_later_steps_follow_the_size_of_the_table_too(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(placement, "TASK_BYTES", 1000)
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    before_output = plan[: plan.rindex("Exchange hashpartitioning(id_cita")] if "Exchange hashpartitioning(id_cita" in plan else plan
    assert "REPARTITION_BY_NUM" in before_output
    assert not re.findall(r"Exchange hashpartitioning\(.*ENSURE_REQUIREMENTS", before_output)


def test_months_of_customers_follow_the_size_of_the_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(placement, "TASK_BYTES", 1000)
    plan = analytics.monthly_cohort_retention(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(id_cliente#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.findall(r"Exchange hashpartitioning\(id_cliente.*ENSURE_REQUIREMENTS", plan)
