"""Synthetic tables of any size, generated on the executors.

Every draw is a hash of (seed, salt, row key) taken modulo the range size, so a row's
values depend only on its key: the same parameters give the same rows however the work
is split, and no row is ever shipped from the driver. Draws are uniform and independent;
each column uses its own salt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera import schemas
from tijera.functions import rut
from tijera.functions.timeofday import CLOSING_TIME
from tijera.sources.tables import read_table

# First names, surnames and street addresses used for people (10, 10 and 20 entries).
FIRST_NAMES = ["Sofía", "Matías", "Valentina", "Benjamín", "Isidora", "Vicente", "Florencia", "Joaquín", "Antonia",
               "Tomás"]
SURNAMES = ["González", "Muñoz", "Rojas", "Díaz", "Pérez", "Soto", "Contreras", "Silva", "Martínez", "Sepúlveda"]
CUSTOMER_ADDRESSES = [
    "Av. Libertad 120", "Calle Los Aromos 455", "Pasaje El Roble 78", "Av. Costanera 2010", "Calle Prat 331",
    "Av. Alemania 902", "Calle O'Higgins 64", "Pasaje Las Dalias 15", "Calle Maipú 780", "Av. Colón 1500",
    "Calle Freire 222", "Camino Real 3400", "Calle Baquedano 97", "Av. Pedro de Valdivia 640", "Calle Serrano 18",
    "Pasaje Los Copihues 9", "Calle Yungay 505", "Av. España 1188", "Calle Chacabuco 71", "Camino Las Vertientes 260",
]
# Street addresses used for staff (5 entries).
EMPLOYEE_ADDRESSES = ["Calle Cochrane 40", "Av. Matta 815", "Pasaje Nogales 3", "Calle Lautaro 126", "Av. Grecia 2290"]
# Seven regions and their municipalities (34 in all, each in exactly one region).
GEOGRAPHY = {
    "Metropolitana": ["Santiago", "Providencia", "Las Condes", "Ñuñoa", "Maipú", "La Florida", "Puente Alto"],
    "Valparaíso": ["Valparaíso", "Viña del Mar", "Quilpué", "Villa Alemana", "San Antonio"],
    "Biobío": ["Concepción", "Talcahuano", "Los Ángeles", "Coronel", "San Pedro de la Paz"],
    "Maule": ["Talca", "Curicó", "Linares", "Constitución"],
    "Araucanía": ["Temuco", "Villarrica", "Angol", "Pucón"],
    "Los Lagos": ["Puerto Montt", "Osorno", "Castro", "Puerto Varas"],
    "Coquimbo": ["La Serena", "Coquimbo", "Ovalle", "Illapel", "Vicuña"],
}
# Job titles of salon staff (9 entries).
JOB_TITLES = ["Jefe de salón", "Maestro barbero", "Ayudante de corte", "Especialista en color", "Encargado de caja",
              "Técnico en uñas", "Masajista", "Aprendiz", "Coordinador de turnos"]
# Salon names and addresses (15 each).
SALON_NAMES = ["Espejo del Valle", "Lavanda", "Punto Melena", "Casa Trenza", "Hebra", "El Sillón Rojo", "Brisa y Peine",
               "Marea Capilar", "Tres Espejos", "La Horquilla", "Flequillo", "Taller del Cabello", "Bucle Norte",
               "Navaja y Toalla", "Pausa Salón"]
SALON_ADDRESSES = ["Av. Providencia 1350", "Calle Merced 410", "Av. Apoquindo 3000", "Calle Condell 1190",
                   "Av. Libertad 790", "Calle Barros Arana 600", "Av. Alemania 415", "Calle Varas 250",
                   "Av. Balmaceda 1800", "Calle Prat 980", "Av. Bernardo O'Higgins 77", "Calle Colo Colo 333",
                   "Av. Vicuña Mackenna 7000", "Calle Rancagua 12", "Av. Irarrázaval 2500"]
# Service names by position (20 entries): 1 is a men's haircut, 3 a beard trim.
SERVICE_NAMES = ["Corte de pelo hombre", "Corte de pelo mujer", "Perfilado de barba", "Lavado y secado",
                 "Tintura completa", "Mechas", "Alisado", "Permanente", "Peinado de fiesta", "Tratamiento capilar",
                 "Corte infantil", "Manicure", "Pedicure", "Depilación de cejas", "Maquillaje", "Afeitado clásico",
                 "Balayage", "Keratina", "Masaje capilar", "Extensiones"]
# Product names (20 entries) and list prices (20 entries, 13 distinct values from 4,990 to 24,990).
PRODUCT_NAMES = ["Champú neutro", "Acondicionador", "Gel fijador", "Cera mate", "Spray fijador", "Aceite de argán",
                 "Mascarilla capilar", "Tinte castaño", "Tinte rubio", "Decolorante", "Bálsamo de barba",
                 "Aceite de barba", "Crema de afeitar", "Loción after shave", "Esmalte de uñas", "Removedor de esmalte",
                 "Protector térmico", "Sérum reparador", "Espuma de peinado", "Champú anticaspa"]
PRODUCT_PRICES = [4990 + 20000 * (k % 13) // 12 for k in range(20)]
# Appointment lengths in minutes, starts per day (quarter hours 09:00-16:45) and the date range.
DURATIONS = [30, 45, 60, 90, 120]
FIRST_START, SLOT_SECONDS, SLOTS = 9 * 3600, 900, 32
FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2024, 6, 30)


def pick(key: Column, salt: int, n, seed: int) -> Column:
    """A repeatable uniform draw from 0 to n - 1 for this key, salt and seed."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(int(salt)).cast("bigint"), key.cast("bigint"))
    size = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(h, size.cast("bigint"))


def one_of(values: list, key: Column, salt: int, seed: int) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (pick(key, salt, len(values), seed) + 1).cast("int"))


def between(lo: int, hi: int, key: Column, salt: int, seed: int) -> Column:
    """Uniform whole number from lo to hi inclusive."""
    return F.lit(lo) + pick(key, salt, hi - lo + 1, seed)


def _place(key: Column, salt: int, seed: int) -> tuple[Column, Column]:
    """(region, municipality): a region, then a municipality within it."""
    regions = list(GEOGRAPHY)
    region = one_of(regions, key, salt, seed)
    towns = F.create_map(*[x for r in regions for x in (F.lit(r), F.array(*[F.lit(t) for t in GEOGRAPHY[r]]))])
    options = F.element_at(towns, region)
    town = F.element_at(options, (pick(key, salt + 1, F.size(options), seed) + 1).cast("int"))
    return region, town


def _valid_rut(key: Column, salt: int, seed: int) -> Column:
    digits = F.lpad(pick(key, salt, 100_000_000, seed).cast("string"), 8, "0")
    return rut.with_check(digits)


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, int(n) + 1)


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[table].fields])


def _date(key: Column, salt: int, seed: int, first: dt.date, last: dt.date) -> Column:
    return F.date_add(F.lit(first), pick(key, salt, (last - first).days + 1, seed).cast("int"))


def generate_customers(spark: SparkSession, n: int = 700, seed: int = 0) -> DataFrame:
    """Customers 1..n with names, geography, sex, birth date and a valid identity number."""
    k = F.col("id")
    region, town = _place(k, 4, seed)
    df = _ids(spark, n).select(
        k.alias("id_cliente"), one_of(FIRST_NAMES, k, 1, seed).alias("nombre_cliente"),
        one_of(SURNAMES, k, 2, seed).alias("apellido_cliente"),
        one_of(CUSTOMER_ADDRESSES, k, 3, seed).alias("direccion_cliente"),
        town.alias("comuna_cliente"), region.alias("region_cliente"), one_of(["M", "F"], k, 6, seed).alias("sexo"),
        _date(k, 7, seed, dt.date(1950, 1, 1), dt.date(2005, 12, 30)).alias("fecha_nacimiento"),
        _valid_rut(k, 8, seed).alias("rut_cliente"),
    )
    return _typed(df, "clientes")


def generate_employees(spark: SparkSession, n: int = 200, salons: int = 50, seed: int = 0) -> DataFrame:
    """Employees 1..n with job title, salary, home salon and a valid identity number."""
    k = F.col("id")
    region, town = _place(k, 4, seed)
    df = _ids(spark, n).select(
        k.alias("id_emple"), one_of(FIRST_NAMES, k, 1, seed).alias("nombre_emple"),
        one_of(EMPLOYEE_ADDRESSES, k, 3, seed).alias("direccion_emplea"), town.alias("comuna_emple"),
        region.alias("region_emplea"), one_of(SURNAMES, k, 2, seed).alias("apellido_emple"),
        _valid_rut(k, 8, seed).alias("rut_emplea"), one_of(JOB_TITLES, k, 9, seed).alias("cargo"),
        between(400_000, 1_500_000, k, 10, seed).alias("sueldo"), between(1, salons, k, 11, seed).alias("id_sede"),
    )
    return _typed(df, "empleados")


def generate_salons(spark: SparkSession, n: int = 50, seed: int = 0) -> DataFrame:
    """Salons 1..n with name, address, region and municipality."""
    k = F.col("id")
    region, town = _place(k, 4, seed)
    df = _ids(spark, n).select(
        k.alias("id_sede"), one_of(SALON_NAMES, k, 1, seed).alias("nombre_pelu"),
        one_of(SALON_ADDRESSES, k, 2, seed).alias("direccion_pelu"), town.alias("comuna_pelu"),
        region.alias("region_pelu"),
    )
    return _typed(df, "sede_pelu")


def generate_services(spark: SparkSession, n: int = 20, seed: int = 0) -> DataFrame:
    """Services 1..n: the name fixed by position in the list, a random whole-peso price."""
    k = F.col("id")
    names = F.array(*[F.lit(s) for s in SERVICE_NAMES])
    df = _ids(spark, n).select(
        k.alias("id_serv"), F.element_at(names, (F.pmod(k - 1, F.lit(len(SERVICE_NAMES))) + 1).cast("int")).alias("tipo_serv"),
        between(5_000, 100_000, k, 1, seed).alias("precio_serv"),
    )
    return _typed(df, "servicio")


def generate_products(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    """Products 1..n: name and price drawn independently from fixed lists."""
    k = F.col("id")
    df = _ids(spark, n).select(
        k.alias("id_prod"), one_of(PRODUCT_NAMES, k, 1, seed).alias("nombre_prod"),
        one_of(PRODUCT_PRICES, k, 2, seed).alias("precio_prod"),
    )
    return _typed(df, "producto")


def generate_appointments(
    spark: SparkSession, salons: int = 50, per_salon: int = 1500, employees: int = 200, customers: int = 700,
    seed: int = 0,
) -> DataFrame:
    """Appointments in one consecutive key block per salon, with random staff, customer and time."""
    k = F.col("id")
    start = F.lit(FIRST_START) + F.lit(SLOT_SECONDS) * pick(k, 5, SLOTS, seed)
    minutes = one_of(DURATIONS, k, 6, seed)
    df = _ids(spark, salons * per_salon).select(
        k.alias("id_cita"), (F.floor((k - 1) / per_salon) + 1).alias("id_sede"),
        between(1, employees, k, 1, seed).alias("id_emple"), between(1, customers, k, 2, seed).alias("id_cliente"),
        start.alias("hora_inicio"), F.least(start + minutes * 60, F.lit(CLOSING_TIME)).alias("hora_fin"),
        _date(k, 3, seed, FIRST_DAY, LAST_DAY).alias("fecha_cita"), between(5_000, 100_000, k, 4, seed).alias("total"),
    )
    return _typed(df, "cita")


def line_items_for(appointments: DataFrame, services: int = 20, products: int = 50, seed: int = 0) -> DataFrame:
    """One to three line items per appointment, each a distinct (service, product) pair.

    Pair codes are drawn without replacement: a first code from all N pairs, a second
    from N - 1 and a third from N - 2, each shifted past the codes already taken. This
    is uniform over distinct pairs without any retry loop.
    """
    k = F.col("id_cita")
    n = services * products
    c1 = pick(k, 11, n, seed)
    c2 = pick(k, 12, n - 1, seed)
    c2 = c2 + F.when(c2 >= c1, 1).otherwise(0)
    lo, hi = F.least(c1, c2), F.greatest(c1, c2)
    c3 = pick(k, 13, n - 2, seed)
    c3 = c3 + F.when(c3 >= lo, 1).otherwise(0)
    c3 = c3 + F.when(c3 >= hi, 1).otherwise(0)
    lines = 1 + pick(k, 10, 3, seed)
    codes = F.slice(F.array(c1, c2, c3), 1, lines.cast("int"))
    exploded = appointments.select("id_cita").distinct().select(
        "id_cita", F.posexplode(codes).alias("line", "code")
    )
    line_key = exploded["id_cita"] * 3 + exploded["line"]
    out = exploded.select(
        "id_cita", (F.floor(F.col("code") / products) + 1).alias("id_serv"),
        (F.pmod(F.col("code"), F.lit(products)) + 1).alias("id_prod"),
        between(1, 5, line_key, 14, seed).alias("cantidad"),
    )
    return _typed(out, "cita_detalle")


def generate_line_items(spark: SparkSession, root: str, services: int = 20, products: int = 50, seed: int = 0) -> DataFrame:
    """Line items for every distinct appointment of the cita table under `root`."""
    return line_items_for(read_table(spark, root, "cita"), services, products, seed)
