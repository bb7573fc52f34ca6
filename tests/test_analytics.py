import pytest

from tijera.plans import analytics as a

CASES = [
    (a.monthly_cohort_retention, a.MONTHLY_COHORT_RETENTION_SQL),
    (a.lapsed_customers, a.LAPSED_CUSTOMERS_SQL),
    (a.weekday_hour_load, a.WEEKDAY_HOUR_LOAD_SQL),
    (a.employee_utilization_by_month, a.EMPLOYEE_UTILIZATION_BY_MONTH_SQL),
    (a.salon_concurrency_peak, a.SALON_CONCURRENCY_PEAK_SQL),
    (a.cross_municipality_visits, a.CROSS_MUNICIPALITY_VISITS_SQL),
    (a.visit_duration_histogram, a.VISIT_DURATION_HISTOGRAM_SQL),
    (a.customer_age_band_spend, a.CUSTOMER_AGE_BAND_SPEND_SQL),
    (a.top_services_by_region, a.TOP_SERVICES_BY_REGION_SQL),
    (a.salon_monthly_revenue, a.SALON_MONTHLY_REVENUE_SQL),
    (a.revenue_by_region, a.REVENUE_BY_REGION_SQL),
    (a.rolling_salon_revenue, a.ROLLING_SALON_REVENUE_SQL),
    (a.year_over_year_salon_growth, a.YEAR_OVER_YEAR_SALON_GROWTH_SQL),
    (a.staff_cost_vs_revenue, a.STAFF_COST_VS_REVENUE_SQL),
    (a.service_demand_by_month, a.SERVICE_DEMAND_BY_MONTH_SQL),
    (a.product_consumption_by_salon, a.PRODUCT_CONSUMPTION_BY_SALON_SQL),
    (a.customer_lifetime_summary, a.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (a.customer_revisit_interval, a.CUSTOMER_REVISIT_INTERVAL_SQL),
    (a.employee_home_salon_share, a.EMPLOYEE_HOME_SALON_SHARE_SQL),
    (a.salon_new_customer_share, a.SALON_NEW_CUSTOMER_SHARE_SQL),
    (a.customer_churn_by_cohort, a.CUSTOMER_CHURN_BY_COHORT_SQL),
    (a.employee_weekly_hours, a.EMPLOYEE_WEEKLY_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analytics_matches_sql(spark, data_dir, compare, job, sql, scale):
    root = f"{data_dir}/{scale}"
    got = compare(job(spark, root), root, sql)
    assert len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_hours_merge_overlaps_brute_force(spark, data_dir, scale):
    import collections
    import datetime as dt

    import pyarrow.parquet as pq
    root = f"{data_dir}/{scale}"
    rows = {r["id_cita"]: r for r in pq.read_table(f"{root}/cita.parquet").to_pylist()}
    days = collections.defaultdict(list)
    for r in rows.values():
        if r["hora_fin"] > r["hora_inicio"]:
            days[(r["id_emple"], r["fecha_cita"])].append((r["hora_inicio"], r["hora_fin"]))
    weeks = collections.defaultdict(float)
    for (emple, day), spans in days.items():
        covered, end = 0, None
        for s, e in sorted(spans):
            if end is None or s > end:
                covered += e - s
                end = e
            elif e > end:
                covered += e - end
                end = e
        weeks[(emple, day - dt.timedelta(days=day.weekday()))] += covered / 3600.0
    got = {(r.id_emple, r.semana): (r.horas_reservadas, r.horas_sobre_limite)
           for r in a.employee_weekly_hours(spark, root).collect()}
    assert set(got) == set(weeks)
    for k, h in weeks.items():
        assert abs(got[k][0] - h) < 1e-9 and abs(got[k][1] - max(h - 40.0, 0.0)) < 1e-9
