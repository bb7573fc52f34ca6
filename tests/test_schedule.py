"""Free time and occupancy against SQL, and against a count of single seconds on made-up rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import write_table
from tijera.plans import schedule

DAY = dt.date(2024, 2, 29)


@pytest.mark.parametrize("job,sql", [
    (schedule.open_booking_slots, schedule.OPEN_BOOKING_SLOTS_SQL),
    (schedule.salon_occupancy_rate, schedule.SALON_OCCUPANCY_RATE_SQL),
], ids=["slots", "occupancy"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, compare, job, sql, scale):
    assert compare(job(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql)


@pytest.fixture()
def made_up(spark, tmp_root):
    """Random times that overlap, touch, repeat, pass midnight or have no length."""
    draw = np.random.default_rng(6)
    span = lambda: [int(x) * 600 for x in draw.integers(0, 144, 2)]
    shifts = [(int(draw.integers(3)), int(draw.integers(2)), DAY, *span()) for _ in range(25)]
    hours = [(int(draw.integers(2)), DAY, *span()) for _ in range(5)]
    booked = [(i, int(draw.integers(2)), int(draw.integers(3)), 1, *span(), DAY, Decimal(1)) for i in range(12)]
    write_table(spark, tmp_root, "turno_emple", shifts + shifts[:2])
    write_table(spark, tmp_root, "horario_sede", hours + hours[:1])
    write_table(spark, tmp_root, "cita", booked + booked[:3])
    return shifts, hours, booked


def seconds(start, end):
    return set(range(start, 86400 if end < start else end))


def test_slots_and_occupancy_second_by_second(spark, tmp_root, made_up):
    shifts, hours, booked = made_up
    opening, duty, busy = defaultdict(set), defaultdict(set), defaultdict(set)
    for salon, _, a, b in hours:
        opening[salon] |= seconds(a, b)
    for who, salon, _, a, b in shifts:
        duty[who, salon] |= seconds(a, b) & opening[salon]
    for _, _, who, _, a, b, _, _ in booked:
        busy[who] |= seconds(a, b)
    expected = set()
    for (who, salon), on in duty.items():
        free = on - busy[who]
        for start in (s for s in free if s - 1 not in free):
            end = start
            while end in free:
                end += 1
            if end - start >= 1200:
                expected.add((who, salon, DAY, start, end))
    found = [tuple(r) for r in schedule.open_booking_slots(spark, tmp_root, min_minutes=20).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected

    staffed, taken = defaultdict(int), defaultdict(int)
    for (_, salon), on in duty.items():
        staffed[salon] += len(on)
    for _, salon, _, _, a, b, _, _ in booked:
        taken[salon] += len(seconds(a, b) & opening[salon])
    rates = {(r.id_sede, r.anio, r.mes): (r.segundos_personal, r.segundos_reservados) for r in schedule.salon_occupancy_rate(spark, tmp_root).collect()}
    assert rates == {(s, 2024, 2): (n, taken[s]) for s, n in staffed.items() if n}
