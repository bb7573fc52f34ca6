import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from tests.helpers import write_table
from tijera.plans import baskets


@pytest.mark.parametrize("job,sql", [
    (baskets.services_booked_together, baskets.SERVICES_BOOKED_TOGETHER_SQL),
    (baskets.service_mix_by_salon_month, baskets.SERVICE_MIX_BY_SALON_MONTH_SQL),
], ids=["together", "mix"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, compare, job, sql, scale):
    assert compare(job(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql)


def test_sets_of_any_size_and_exact_limit(spark, tmp_root):
    """Made-up visits: three in thirty book a set of five services, which is exactly the limit."""
    visits = [{1, 2, 3, 4, 5}] * 3 + [{1, 2}] * 7 + [{6, 7}] * 2 + [{1}] * 8 + [set()] * 10
    day = dt.date(2024, 1, 1)
    write_table(spark, tmp_root, "cita", [(i, 1, 1, 1, 0, 60, day, Decimal(5)) for i in range(30)] + [(0, 1, 1, 1, 0, 60, day, Decimal(5))])
    write_table(spark, tmp_root, "cita_detalle", [(i, s, p, None) for i, v in enumerate(visits) for s in v for p in (1, 2)] + [(99, 6, 1, 1), (12, 8, 1, 1)])
    write_table(spark, tmp_root, "sede_pelu", [(1, "a", "b", "c", None)])
    write_table(spark, tmp_root, "clientes", [(1, "a", "b", "c", "d", "e", "F", day, "1-9")])
    write_table(spark, tmp_root, "servicio", [(i, "s", Decimal(1)) for i in range(1, 8)])
    share = lambda s: sum(set(s) <= v for v in visits) / 30
    expected = {}
    for size in range(2, 6):
        for s in combinations(range(1, 8), size):
            if share(s) >= 0.1:
                chance = 1.0
                for x in s:
                    chance *= share([x])
                expected[s] = (round(30 * share(s)), pytest.approx(share(s)), pytest.approx(share(s) / chance))
    found = {tuple(r.servicios): (r.citas, r.proporcion, r.lift) for r in baskets.services_booked_together(spark, tmp_root, 0.1).collect()}
    assert found == expected and (1, 2, 3, 4, 5) in found
    assert baskets.services_booked_together(spark, tmp_root, 0.9).count() == 0
