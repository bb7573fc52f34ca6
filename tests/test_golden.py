"""Twelve reports over eight made-up appointments, with answers worked out by hand."""

import datetime as dt
import decimal

import pytest

from tests.helpers import write_table
from tijera.plans import reports as r


def _t(text):
    h, m, s = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + s


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # All rows below are made up for this test.
    root = str(tmp_path_factory.mktemp("golden"))
    salons = [(1, "Norte"), (2, "Norte"), (3, "Sur"), (4, "Isla"), (5, "Valle")]
    write_table(spark, root, "sede_pelu", [dict(id_sede=i, nombre_pelu="S", direccion_pelu="D", comuna_pelu=c)
                                           for i, c in salons])
    people = [(1, "Norte", "M"), (2, "Sur", "M"), (3, "Campo", "F"), (4, "Campo", "M"), (5, "Norte", "M")]
    write_table(spark, root, "clientes", [dict(id_cliente=i, nombre_cliente=f"N{i}", apellido_cliente=f"A{i}",
                                               direccion_cliente="D", comuna_cliente=c, region_cliente="R", sexo=s,
                                               fecha_nacimiento=dt.date(1990, 1, 1), rut_cliente="00000006-K")
                                          for i, c, s in people])
    write_table(spark, root, "empleados", [dict(id_emple=i, nombre_emple=f"E{i}", id_sede=1) for i in (1, 2)])
    write_table(spark, root, "servicio", [dict(id_serv=i, tipo_serv=f"S{i}", precio_serv=decimal.Decimal(1))
                                          for i in (1, 2, 3)])
    write_table(spark, root, "producto", [dict(id_prod=i, precio_prod=decimal.Decimal(1)) for i in (1, 2)])
    lines = [(1, 1, 1), (2, 1, 1), (2, 3, 1), (3, 1, 1), (3, 3, 1), (4, 3, 2), (6, 2, 1)]
    write_table(spark, root, "cita_detalle", [dict(id_cita=a, id_serv=s, id_prod=p, cantidad=1) for a, s, p in lines])
    appts = [
        (1, 1, 1, 1, "09:00:00", "09:30:00", "2019-01-10", 100), (2, 1, 2, 3, "10:00:00", "12:00:00", "2019-01-11", 200),
        (3, 2, 2, 2, "09:15:00", "10:00:00", "2020-01-05", 300), (4, 2, 1, 1, "09:15:00", "10:15:00", "2023-03-01", 400),
        (5, 1, 1, 1, "16:45:00", "17:00:00", "2023-03-31", 50), (6, 3, 2, 5, "11:00:00", "11:30:00", "2023-12-31", 600),
        (7, 4, 2, 3, "23:30:00", "00:30:00", "2024-01-01", 700), (8, 1, 1, 1, "11:00:00", "12:30:00", "2020-01-20", 80),
    ]
    write_table(spark, root, "cita", [
        dict(id_cita=a, id_sede=s, id_emple=e, id_cliente=c, hora_inicio=_t(b), hora_fin=_t(f),
             fecha_cita=dt.date.fromisoformat(d), total=decimal.Decimal(t))
        for a, s, e, c, b, f, d, t in appts
    ])
    return root


def _rows(df, *cols):
    return sorted(tuple(int(x) if isinstance(x, decimal.Decimal) else x for x in row) for row in df.select(*cols).collect())


def test_peak_slot_tie_goes_to_earliest(spark, root):
    got = _rows(r.peak_slot_by_salon(spark, root), "id_sede", "horario_pick", "num_citas")
    assert got == [(1, "09:00:00", 1), (2, "09:15:00", 2), (3, "11:00:00", 1), (4, "23:30:00", 1)]


def test_customer_spend_merges_salons_of_one_municipality(spark, root):
    got = _rows(r.customer_spend(spark, root), "id_cliente", "comuna_pelu", "total_gasto")
    assert got == sorted([(3, "Isla", 700), (1, "Norte", 630), (5, "Sur", 600), (2, "Norte", 300), (3, "Norte", 200)])


def test_employee_revenue_respects_year_boundary(spark, root):
    got = _rows(r.employee_monthly_revenue(spark, root), "id_emple", "comuna_pelu", "mes", "total_ganado")
    assert got == [(1, "Norte", 3, 450), (2, "Sur", 12, 600)]


def test_customers_by_salon_visit_match_on_salon(spark, root):
    assert _rows(r.customers_by_salon_visit(spark, root), "id_cliente") == [(1,), (5,)]


def test_peak_slot_by_month_keeps_years_apart(spark, root):
    got = _rows(r.peak_slot_by_salon_month(spark, root), "id_sede", "anio", "mes", "hora_inicio", "num_citas")
    assert got == [(1, 2019, 1, "09:00:00", 1), (1, 2020, 1, "11:00:00", 1), (2, 2020, 1, "09:15:00", 1)]


def test_longest_visit_pools_years_and_keeps_negative(spark, root):
    got = _rows(r.longest_visit_per_customer(spark, root), "id_cliente", "id_sede", "mes", "duracion_maxima")
    assert got == sorted([(1, 1, 1, 5400), (3, 1, 1, 7200), (1, 1, 3, 900), (2, 2, 1, 2700), (1, 2, 3, 3600),
                          (5, 3, 12, 1800), (3, 4, 1, -82800)])


def test_busiest_employee_tie_goes_to_lower_id(spark, root):
    assert _rows(r.busiest_employee_by_month(spark, root), "id_emple", "mes", "num_citas") == [(1, 1, 1)]


def test_municipality_coverage_both_unmatched_sides(spark, root):
    got = _rows(r.municipality_coverage(spark, root), "comuna", "cantidad_peluquerias", "cantidad_clientes_residentes")
    assert got == [("Campo", 0, 2), ("Isla", 1, 0), ("Norte", 2, 2), ("Sur", 1, 1)]


def test_top_spender_ranks_the_sum(spark, root):
    got = _rows(r.top_spenders_by_salon(spark, root), "id_sede", "id_cliente", "total_gasto")
    assert got == [(1, 1, 230), (2, 1, 400), (3, 5, 600), (4, 3, 700)]


def test_top_earner_keeps_salons_apart(spark, root):
    got = _rows(r.top_earners_by_salon_month(spark, root), "id_sede", "mes", "id_emple", "total_ganado")
    assert got == [(1, 3, 1, 50), (2, 3, 1, 400), (3, 12, 2, 600)]


def test_all_services_over_any_visits_and_within_one(spark, root):
    assert _rows(r.customers_with_all_services(spark, root), "id_cliente") == [(1,), (2,)]
    assert _rows(r.customers_with_all_services_same_visit(spark, root), "id_cliente") == [(2,)]


def test_longest_visit_one_winner_per_month(spark, root):
    got = _rows(r.longest_visit_by_salon_month(spark, root), "id_sede", "anio", "mes", "id_cliente", "duracion_maxima")
    assert got == [(1, 2019, 1, 3, 7200), (1, 2020, 1, 1, 5400), (1, 2023, 3, 1, 900), (2, 2020, 1, 2, 2700),
                   (2, 2023, 3, 1, 3600), (3, 2023, 12, 5, 1800), (4, 2024, 1, 3, -82800)]
