"""Validation rules for the raw form submissions.

Each form field has a kind; a kind says when a typed value fails and how it converts to
the table's type. The same rules drive the type-violation audit, every ingestion job
and the streaming intake, so a submission gets the same verdict on every path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijera.functions.timeofday import parse_form_time
from tijera.functions.values import DIGITS, identifier, iso_date, money

TEXT = "text"            # required text: fails only when null; empty is valid
OPTIONAL_TEXT = "text?"  # may be null
SEX = "sex"              # fails when null or longer than one character
DATE = "date"            # a real date written YYYY-MM-DD
TIME = "time"            # H:MM, HH:MM or HH:MM:SS
MONEY = "money"          # plain number, optional minus, at most two decimals
ID = "id"                # digits
OPTIONAL_ID = "id?"      # digits, or null or empty

# Form table -> [(form column, kind)], in the target table's column order.
RULES: dict[str, list[tuple[str, str]]] = {
    "ingreso_clientes": [
        ("nombre_cliente", TEXT), ("apellido_cliente", TEXT), ("direccion_cliente", TEXT),
        ("comuna_cliente", TEXT), ("region_cliente", TEXT), ("sexo", SEX),
        ("fecha_nacimiento", DATE), ("rut_cliente", TEXT),
    ],
    "ingreso_empleados": [
        ("nombre_emple", TEXT), ("direccion_emplea", TEXT), ("comuna_emple", TEXT),
        ("region_emplea", TEXT), ("apellido_emple", TEXT), ("rut_emplea", TEXT), ("cargo", TEXT),
        ("sueldo", MONEY), ("id_sede", OPTIONAL_ID),
    ],
    "ingreso_citas": [
        ("id_sede", ID), ("id_emple", ID), ("id_cliente", ID), ("hora_inicio", TIME),
        ("hora_fin", TIME), ("fecha_cita", DATE), ("total", MONEY),
    ],
}

# Catalogue forms: formulario -> [(form column, kind, target column)], in target order.
CATALOGUE: dict[str, list[tuple[str, str, str]]] = {
    "servicio": [("nombre", TEXT, "tipo_serv"), ("precio", MONEY, "precio_serv")],
    "producto": [("nombre", OPTIONAL_TEXT, "nombre_prod"), ("precio", MONEY, "precio_prod")],
    "sede": [
        ("nombre", TEXT, "nombre_pelu"), ("direccion", TEXT, "direccion_pelu"),
        ("comuna", TEXT, "comuna_pelu"), ("region", OPTIONAL_TEXT, "region_pelu"),
    ],
}


def typed(col: Column, kind: str) -> Column:
    """The converted value (null when it does not convert)."""
    if kind in (TEXT, OPTIONAL_TEXT, SEX):
        return col
    if kind == DATE:
        return iso_date(col)
    if kind == TIME:
        return parse_form_time(col)
    if kind == MONEY:
        return money(col)
    if kind in (ID, OPTIONAL_ID):
        return identifier(col)
    raise ValueError(kind)


def fails(col: Column, kind: str) -> Column:
    """True when the value typed in `col` is not acceptable for `kind`."""
    if kind == TEXT:
        return col.isNull()
    if kind == OPTIONAL_TEXT:
        return F.lit(False)
    if kind == SEX:
        return col.isNull() | (F.length(col) > 1)
    if kind == OPTIONAL_ID:
        return ~(col.isNull() | (col == "")) & ~col.rlike(DIGITS)
    if kind == ID:  # digits, however many
        return col.isNull() | ~col.rlike(DIGITS)
    return col.isNull() | (col == "") | typed(col, kind).isNull()


def error_columns(rules: list[tuple[str, str]], names: list[str] | None = None) -> Column:
    """Array of failing column names, in rule order (empty when the row is accepted)."""
    names = names or [c for c, _ in rules]
    flags = [F.when(fails(F.col(c), k), F.lit(n)) for (c, k), n in zip(rules, names)]
    return F.array_compact(F.array(*flags))


def distinct_submissions(df: DataFrame) -> DataFrame:
    """One row per id_envio; re-delivered rows are identical copies."""
    return df.dropDuplicates(["id_envio"])


def violations(df: DataFrame, table: str) -> DataFrame:
    """(tabla, id_envio, columna, valor) for every failing typed value of one form table."""
    subs = distinct_submissions(df)
    if table == "ingreso_catalogo":
        structs = []
        for form, rules in CATALOGUE.items():
            for c, k, _ in rules:
                bad = (F.col("formulario") == form) & fails(F.col(c), k)
                structs.append(F.when(bad, F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor"))))
    else:
        structs = [
            F.when(fails(F.col(c), k), F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")))
            for c, k in RULES[table]
        ]
    bad = subs.select("id_envio", F.explode(F.array_compact(F.array(*structs))).alias("v"))
    return bad.select(F.lit(table).alias("tabla"), "id_envio", "v.columna", "v.valor")


FORM_TABLES = ("ingreso_clientes", "ingreso_empleados", "ingreso_citas", "ingreso_catalogo")


def fails_sql(v: str, kind: str) -> str:
    """The rule of `fails`, stated in DuckDB SQL for the column named `v` (used to cross-check the Spark rules)."""
    short = f"(regexp_full_match({v}, '[0-9]{{1,2}}:[0-5][0-9]') AND CAST(split_part({v}, ':', 1) AS INTEGER) <= 23)"
    long = f"(regexp_full_match({v}, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part({v}, ':', 1) AS INTEGER) <= 23)"
    date = f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)"
    return {
        TEXT: f"{v} IS NULL",
        OPTIONAL_TEXT: "FALSE",
        SEX: f"({v} IS NULL OR length({v}) > 1)",
        DATE: f"({v} IS NULL OR NOT coalesce({date}, FALSE))",
        TIME: f"({v} IS NULL OR NOT coalesce({short} OR {long}, FALSE))",
        MONEY: f"({v} IS NULL OR NOT regexp_full_match({v}, '-?[0-9]+([.][0-9]{{1,2}})?'))",
        ID: f"({v} IS NULL OR NOT regexp_full_match({v}, '[0-9]+'))",
        OPTIONAL_ID: f"(coalesce({v}, '') <> '' AND NOT regexp_full_match({v}, '[0-9]+'))",
    }[kind]


def check_types(batch: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) for a batch of one form table.

    `accepted` holds the submissions that pass, with every field converted to its column's
    type; `rejects` holds the others as typed, with columnas_error naming the failing
    columns. Together they hold every distinct submission exactly once. Only types and
    required values are checked here; references to other tables are the ingest jobs' work.
    """
    subs = distinct_submissions(batch)
    if table == "ingreso_catalogo":
        flags = [
            F.when((F.col("formulario") == form) & fails(F.col(c), k), F.lit(c))
            for form, rules in CATALOGUE.items() for c, k, _ in rules
        ]
        judged = subs.withColumn("columnas_error", F.array_distinct(F.array_compact(F.array(*flags))))
        converted = ["formulario", "nombre", money(F.col("precio")).alias("precio"), "direccion", "comuna", "region"]
    else:
        rules = RULES[table]
        judged = subs.withColumn("columnas_error", error_columns(rules))
        converted = [typed(F.col(c), k).alias(c) for c, k in rules]
    accepted = judged.where(F.size("columnas_error") == 0).select("id_envio", "enviado_en", *converted)
    rejects = judged.where(F.size("columnas_error") > 0)
    return accepted, rejects
