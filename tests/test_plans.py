"""Plan properties that matter at scale, checked on the physical plans."""

import pytest

from tijera.plans import analytics, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_feeds(plan):
    """The operator under every single-partition exchange (ungrouped partial aggregates are fine)."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("job", [reports.employee_monthly_revenue, reports.busiest_employee_by_month,
                                 reports.peak_slot_by_salon_month, reports.top_earners_by_salon_month,
                                 analytics.staff_cost_vs_revenue], ids=lambda j: j.__name__)
def test_year_filter_reaches_the_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "GreaterThanOrEqual(fecha_cita" in plan and "LessThan(fecha_cita" in plan


def test_salon_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.customers_by_salon_visit(spark, sf001))
    assert "In(id_sede" in plan or "Or(EqualTo(id_sede" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.longest_visit_per_customer(spark, sf001))
    scan = [line for line in plan.splitlines() if "cita.parquet" in line and "ReadSchema" in line]
    assert scan and all("total" not in line and "id_emple" not in line for line in scan)


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(reports.top_spenders_by_salon(spark, sf001, k=3))
    assert plan.count("WindowGroupLimit") >= 2


def test_broadcast_only_below_the_size_limit(spark, sf001, monkeypatch):
    from tijera.operators import joins

    small_plan = _plan(reports.customer_spend(spark, sf001))
    assert "BroadcastHashJoin" in small_plan
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", 1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big_plan = _plan(reports.customer_spend(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in big_plan and "SortMergeJoin" in big_plan
