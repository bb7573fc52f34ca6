import pytest

from tijera.plans import reports as r

CASES = [
    (r.peak_slot_by_salon, r.PEAK_SLOT_BY_SALON_SQL),
    (r.customer_spend, r.CUSTOMER_SPEND_SQL),
    (r.employee_monthly_revenue, r.EMPLOYEE_MONTHLY_REVENUE_SQL),
    (r.customers_by_salon_visit, r.CUSTOMERS_BY_SALON_VISIT_SQL),
    (r.peak_slot_by_salon_month, r.PEAK_SLOT_BY_SALON_MONTH_SQL),
    (r.longest_visit_per_customer, r.LONGEST_VISIT_PER_CUSTOMER_SQL),
    (r.busiest_employee_by_month, r.BUSIEST_EMPLOYEE_BY_MONTH_SQL),
    (r.municipality_coverage, r.MUNICIPALITY_COVERAGE_SQL),
    (r.top_spenders_by_salon, r.TOP_SPENDERS_BY_SALON_SQL),
    (r.top_earners_by_salon_month, r.TOP_EARNERS_BY_SALON_MONTH_SQL),
    (r.customers_with_all_services, r.CUSTOMERS_WITH_ALL_SERVICES_SQL),
    (r.customers_with_all_services_same_visit, r.CUSTOMERS_WITH_ALL_SERVICES_SAME_VISIT_SQL),
    (r.longest_visit_by_salon_month, r.LONGEST_VISIT_BY_SALON_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, compare, job, sql, scale):
    root = f"{data_dir}/{scale}"
    got = compare(job(spark, root), root, sql)
    assert len(got) > 0


def test_peak_slot_order_is_by_salon(spark, sf001):
    ids = [row.id_sede for row in r.peak_slot_by_salon(spark, sf001).collect()]
    assert ids == sorted(ids)
