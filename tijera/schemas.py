"""Declared schemas of every table the library reads or writes.

The operational tables are what the booking system exports; the warehouse is a star
schema with one fact (`factcitas`) and three dimensions. Money is decimal(19,2), times of
day are int seconds since midnight, keys are 64-bit. Schemas are always declared, never
inferred, so a missing column or a changed type fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = T.LongType()
MONEY = T.DecimalType(19, 2)
TEXT = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENTES = _struct(
    ("id_cliente", KEY), ("nombre_cliente", TEXT), ("apellido_cliente", TEXT),
    ("direccion_cliente", TEXT), ("comuna_cliente", TEXT), ("region_cliente", TEXT),
    ("sexo", TEXT), ("fecha_nacimiento", T.DateType()), ("rut_cliente", TEXT),
)
PRODUCTO = _struct(("id_prod", KEY), ("nombre_prod", TEXT), ("precio_prod", MONEY))
SEDE_PELU = _struct(
    ("id_sede", KEY), ("nombre_pelu", TEXT), ("direccion_pelu", TEXT),
    ("comuna_pelu", TEXT), ("region_pelu", TEXT),
)
SERVICIO = _struct(("id_serv", KEY), ("tipo_serv", TEXT), ("precio_serv", MONEY))
EMPLEADOS = _struct(
    ("id_emple", KEY), ("nombre_emple", TEXT), ("direccion_emplea", TEXT),
    ("comuna_emple", TEXT), ("region_emplea", TEXT), ("apellido_emple", TEXT),
    ("rut_emplea", TEXT), ("cargo", TEXT), ("sueldo", MONEY), ("id_sede", KEY),
)
CITA = _struct(
    ("id_cita", KEY), ("id_sede", KEY), ("id_emple", KEY), ("id_cliente", KEY),
    ("hora_inicio", T.IntegerType()), ("hora_fin", T.IntegerType()),
    ("fecha_cita", T.DateType()), ("total", MONEY),
)
CITA_DETALLE = _struct(
    ("id_cita", KEY), ("id_serv", KEY), ("id_prod", KEY), ("cantidad", T.IntegerType()),
)
HORARIO_SEDE = _struct(("id_sede", KEY), ("fecha", T.DateType()), ("hora_apertura", T.IntegerType()), ("hora_cierre", T.IntegerType()))
TURNO_EMPLE = _struct(
    ("id_emple", KEY), ("id_sede", KEY), ("fecha", T.DateType()), ("hora_inicio", T.IntegerType()), ("hora_fin", T.IntegerType()),
)

DIMCLIENTES = CLIENTES
DIMEMPLEADOS = _struct(
    ("id_emple", KEY), ("nombre_emple", TEXT), ("apellido_emple", TEXT),
    ("direccion_emplea", TEXT), ("comuna_emple", TEXT), ("region_emplea", TEXT),
    ("rut_emplea", TEXT), ("cargo", TEXT), ("sueldo", MONEY), ("id_sede", KEY),
)
DIMSERVICIOS = SERVICIO
FACTCITAS = T.StructType(
    CITA.fields
    + [T.StructField("comuna_pelu", TEXT, True), T.StructField("comuna_cliente", TEXT, True),
       T.StructField("anio", T.IntegerType(), True)]
)

_STAMP = [("id_envio", KEY), ("enviado_en", T.TimestampType())]
INGRESO_CLIENTES = _struct(
    *_STAMP, ("nombre_cliente", TEXT), ("apellido_cliente", TEXT), ("direccion_cliente", TEXT),
    ("comuna_cliente", TEXT), ("region_cliente", TEXT), ("sexo", TEXT),
    ("fecha_nacimiento", TEXT), ("rut_cliente", TEXT),
)
INGRESO_EMPLEADOS = _struct(
    *_STAMP, ("nombre_emple", TEXT), ("apellido_emple", TEXT), ("direccion_emplea", TEXT),
    ("comuna_emple", TEXT), ("region_emplea", TEXT), ("rut_emplea", TEXT), ("cargo", TEXT),
    ("sueldo", TEXT), ("id_sede", TEXT),
)
INGRESO_CITAS = _struct(
    *_STAMP, ("id_sede", TEXT), ("id_emple", TEXT), ("id_cliente", TEXT), ("hora_inicio", TEXT),
    ("hora_fin", TEXT), ("fecha_cita", TEXT), ("total", TEXT),
)
INGRESO_CATALOGO = _struct(
    *_STAMP, ("formulario", TEXT), ("nombre", TEXT), ("precio", TEXT), ("direccion", TEXT),
    ("comuna", TEXT), ("region", TEXT),
)
VOLCADO_SQL = _struct(("id_linea", KEY), ("archivo", TEXT), ("texto", TEXT))

SCHEMAS: dict[str, T.StructType] = {
    "clientes": CLIENTES,
    "producto": PRODUCTO,
    "sede_pelu": SEDE_PELU,
    "servicio": SERVICIO,
    "empleados": EMPLEADOS,
    "cita": CITA,
    "cita_detalle": CITA_DETALLE,
    "horario_sede": HORARIO_SEDE,
    "turno_emple": TURNO_EMPLE,
    "dimclientes": DIMCLIENTES,
    "dimempleados": DIMEMPLEADOS,
    "dimservicios": DIMSERVICIOS,
    "factcitas": FACTCITAS,
    "ingreso_clientes": INGRESO_CLIENTES,
    "ingreso_empleados": INGRESO_EMPLEADOS,
    "ingreso_citas": INGRESO_CITAS,
    "ingreso_catalogo": INGRESO_CATALOGO,
    "volcado_sql": VOLCADO_SQL,
}

# The seven tables of the booking system, in dependency order (parents first).
OPERATIONAL = ("clientes", "producto", "sede_pelu", "servicio", "empleados", "cita", "cita_detalle")

# Columns allowed to hold nulls; every other operational column is required.
OPTIONAL = {
    "producto": ("nombre_prod",),
    "sede_pelu": ("region_pelu",),
    "cita_detalle": ("cantidad",),
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "clientes": ("id_cliente",),
    "producto": ("id_prod",),
    "sede_pelu": ("id_sede",),
    "servicio": ("id_serv",),
    "empleados": ("id_emple",),
    "cita": ("id_cita",),
    "cita_detalle": ("id_cita", "id_serv", "id_prod"),
    "dimclientes": ("id_cliente",),
    "dimempleados": ("id_emple",),
    "dimservicios": ("id_serv",),
    "factcitas": ("id_cita",),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("empleados", "id_sede", "sede_pelu", "id_sede"),
    ("cita", "id_sede", "sede_pelu", "id_sede"),
    ("cita", "id_emple", "empleados", "id_emple"),
    ("cita", "id_cliente", "clientes", "id_cliente"),
    ("cita_detalle", "id_cita", "cita", "id_cita"),
    ("cita_detalle", "id_serv", "servicio", "id_serv"),
    ("cita_detalle", "id_prod", "producto", "id_prod"),
)

# Warehouse target -> (source table, key column).
WAREHOUSE = {
    "factcitas": ("cita", "id_cita"),
    "dimclientes": ("clientes", "id_cliente"),
    "dimempleados": ("empleados", "id_emple"),
    "dimservicios": ("servicio", "id_serv"),
}


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


def required_columns(table: str) -> list[str]:
    optional = OPTIONAL.get(table, ())
    return [c for c in columns(table) if c not in optional]
