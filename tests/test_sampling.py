import collections
import math

import pyarrow.parquet as pq
import pytest

from tijera.plans import sampling as s
from tijera.plans.visits import visits


def _appointments(root):
    rows = {}
    for r in pq.read_table(f"{root}/cita.parquet").to_pylist():
        rows[r["id_cita"]] = r
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    v = visits(spark, root).collect()
    exact = collections.defaultdict(set)
    for r in v:
        exact[(r.id_sede, r.fecha_cita.year, r.fecha_cita.month)].add(r.id_cliente)
    got = {(r.id_sede, r.anio, r.mes): r.clientes_estimados
           for r in s.approx_distinct_customers_by_salon_month(spark, root).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert got[k] >= 1 and abs(got[k] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_rank_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    durs = collections.defaultdict(list)
    for r in _appointments(root).values():
        if r["hora_fin"] > r["hora_inicio"]:
            durs[r["id_sede"]].append(r["hora_fin"] - r["hora_inicio"])
    got = {r.id_sede: r for r in s.approx_visit_duration_quantiles(spark, root).collect()}
    assert set(got) == set(durs)
    for sede, d in durs.items():
        d.sort()
        n = len(d)
        assert got[sede].n == n
        for q, v in ((0.5, got[sede].p50), (0.9, got[sede].p90)):
            lo = sum(1 for x in d if x < v) + 1
            hi = sum(1 for x in d if x <= v)
            assert hi >= lo, "value must occur"
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("phi", [0.001, 0.01])
def test_top_customers_bounds(spark, data_dir, scale, phi):
    root = f"{data_dir}/{scale}"
    appts = _appointments(root)
    n = len(appts)
    counts = collections.Counter(r["id_cliente"] for r in appts.values())
    got = {r.id_cliente: r.citas_estimadas for r in s.approx_top_customers(spark, root, phi=phi).collect()}
    for c, k in counts.items():
        if k >= phi * n:
            assert c in got
        if k < (phi - 0.0005) * n:
            assert c not in got
    for c, e in got.items():
        assert counts[c] - 0.0005 * n <= e <= counts[c]
    walk_in = counts.most_common(1)[0][0]
    assert walk_in in got


def test_misra_gries_error_with_few_counters(spark):
    from tijera.operators.heavy_hitters import misra_gries
    df = spark.range(0, 20000).selectExpr("CAST(CASE WHEN id % 3 = 0 THEN 7 ELSE id % 500 END AS BIGINT) AS x").repartition(6)
    est = {r.x: (r.estimate, r.total) for r in misra_gries(df, "x", 0.01).collect()}
    true = collections.Counter(7 if i % 3 == 0 else i % 500 for i in range(20000))
    assert all(true[x] - 0.01 * 20000 <= e <= true[x] for x, (e, _) in est.items())
    assert est[7][1] == 20000 and est[7][0] >= true[7] - 200


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stratified_sample_exact_sizes(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    appts = _appointments(root)
    per = collections.Counter(r["id_sede"] for r in appts.values())
    for fraction in (0.01, 0.07, 0.5):
        got = s.stratified_appointment_sample(spark, root, fraction=fraction, seed=3).collect()
        ids = [r.id_cita for r in got]
        assert len(ids) == len(set(ids))
        sizes = collections.Counter(r.id_sede for r in got)
        assert sizes == {k: math.ceil(round(fraction * v, 12)) for k, v in per.items()}
        assert all(tuple(r) == tuple(appts[r.id_cita].values()) for r in got)
    a = {r.id_cita for r in s.stratified_appointment_sample(spark, root, 0.05, seed=1).collect()}
    b = {r.id_cita for r in s.stratified_appointment_sample(spark, root, 0.05, seed=1).repartition(3).collect()}
    c = {r.id_cita for r in s.stratified_appointment_sample(spark, root, 0.05, seed=2).collect()}
    assert a == b and a != c
