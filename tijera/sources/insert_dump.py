"""SQL seed files: one single-row ``INSERT INTO t (cols) VALUES (vals);`` per line.

Parsing runs entirely in JVM expressions: a regular expression splits a line into table,
column list and value list; a second one validates the value list and extracts its
tokens with their quotes kept, so an unquoted NULL (a null) and a quoted 'NULL' (text)
stay different. Values are then aligned to the table's own column order by name and
converted with the table's declared types.

Export goes the other way: every row becomes one line that parses back to the same row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tijera import schemas
from tijera.functions.timeofday import hms, parse_dump_time
from tijera.functions.values import iso_date, money
from tijera.sources.tables import append_table, read_table, scratch_root

TIME_COLUMNS = {"hora_inicio", "hora_fin"}  # int seconds in tables, HH:MM:SS text in dumps

_STATEMENT = r"(?is)^\s*INSERT\s+INTO\s+([A-Za-z_][A-Za-z0-9_]*)\s*\(([^()]*)\)\s*VALUES\s*\((.*)\)\s*;\s*$"
_VALUE = r"'(?:[^']++|'')*+'|(?i:NULL)|-?[0-9]+(?:\.[0-9]+)?"
_VALUE_LIST = rf"^\s*(?:{_VALUE})(?:\s*,\s*(?:{_VALUE}))*\s*$"
_INTEGER = r"^-?[0-9]+$"


def _unquote(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return (
        F.when(F.upper(token) == "NULL", F.lit(None).cast("string"))
        .when(token.startswith("'"), F.replace(inner, F.lit("''"), F.lit("'")))
        .otherwise(token)
    )


def _converts(value: Column, column: str, dtype: T.DataType) -> Column:
    """True when a (non-null) text value converts to the column's type."""
    if column in TIME_COLUMNS:
        return parse_dump_time(value).isNotNull()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return value.rlike(_INTEGER) & value.try_cast(dtype.simpleString()).isNotNull()
    if isinstance(dtype, T.DecimalType):
        return money(value).isNotNull()
    if isinstance(dtype, T.DateType):
        return iso_date(value).isNotNull()
    return F.lit(True)


def typed_value(value: Column, column: str, dtype: T.DataType) -> Column:
    if column in TIME_COLUMNS:
        return parse_dump_time(value)
    if isinstance(dtype, T.DecimalType):
        return money(value)
    if isinstance(dtype, T.DateType):
        return iso_date(value)
    return value.try_cast(dtype.simpleString()) if not isinstance(dtype, T.StringType) else value


def parse_lines(lines: DataFrame) -> DataFrame:
    """(id_linea, archivo, tabla, ok, valores, motivo) for every non-blank, non-comment line."""
    text = F.col("texto")
    kept = lines.where(~(F.trim(text) == "") & ~text.startswith("--"))
    parts = kept.select(
        "id_linea", "archivo",
        F.lower(F.regexp_extract(text, _STATEMENT, 1)).alias("_t"),
        F.regexp_extract(text, _STATEMENT, 2).alias("_cols"),
        F.regexp_extract(text, _STATEMENT, 3).alias("_vals"),
        text.rlike(_STATEMENT).alias("_stmt"),
    )
    parts = parts.withColumn("_names", F.transform(F.split("_cols", ","), lambda c: F.lower(F.trim(c))))
    parts = parts.withColumn("_listed", F.col("_vals").rlike(_VALUE_LIST))
    parts = parts.withColumn("_tokens", F.regexp_extract_all("_vals", F.lit(f"({_VALUE})"), 1))
    parts = parts.withColumn("_values", F.transform("_tokens", _unquote))

    aligned = F.lit(None).cast("array<string>")
    known_table = F.lit(False)
    columns_ok = F.lit(False)
    converts = F.lit(False)
    complete = F.lit(False)
    for table in schemas.OPERATIONAL:
        fields = schemas.SCHEMAS[table].fields
        names = [f.name for f in fields]
        is_t = F.col("_t") == table
        pos = {n: F.array_position("_names", F.lit(n)) for n in names}
        vals = {n: F.when(pos[n] > 0, F.try_element_at("_values", pos[n].cast("int"))) for n in names}
        arr = F.array(*[vals[n] for n in names])
        listed_ok = F.forall("_names", lambda c: F.array_contains(F.array(*[F.lit(n) for n in names]), c))
        conv = F.lit(True)
        for f in fields:
            conv = conv & (vals[f.name].isNull() | _converts(vals[f.name], f.name, f.dataType))
        req = F.lit(True)
        for n in schemas.required_columns(table):
            req = req & vals[n].isNotNull()
        aligned = F.when(is_t, arr).otherwise(aligned)
        known_table = known_table | is_t
        columns_ok = F.when(is_t, listed_ok).otherwise(columns_ok)
        converts = F.when(is_t, conv).otherwise(converts)
        complete = F.when(is_t, req).otherwise(complete)

    well = (
        F.col("_stmt") & known_table & F.col("_listed") & columns_ok
        & (F.size("_names") == F.size("_values"))
    )
    reason = (
        F.when(~F.col("_stmt"), F.lit("not an INSERT statement"))
        .when(~known_table, F.lit("unknown table"))
        .when(~F.col("_listed"), F.lit("malformed value list"))
        .when(~columns_ok, F.lit("unknown column"))
        .when(F.size("_names") != F.size("_values"), F.lit("column and value counts differ"))
        .when(~converts, F.lit("value of the wrong type"))
        .when(~complete, F.lit("required value missing"))
    )
    return parts.select(
        "id_linea", "archivo",
        F.when(well, F.col("_t")).alias("tabla"),
        (well & converts & complete).alias("ok"),
        F.when(well, aligned).alias("valores"),
        F.when(~(well & converts & complete), reason).alias("motivo"),
    )


def typed_rows(parsed: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines of one table as rows with its declared schema, after the line's own columns in `keep`."""
    fields = schemas.SCHEMAS[table].fields
    rows = parsed.where(F.col("ok") & (F.col("tabla") == table))
    return rows.select(*keep, *[
        typed_value(F.col("valores")[i], f.name, f.dataType).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)
    ])


def ingest_dump_into(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Parse the seed lines under `root`, append accepted rows per table, quarantine the rest."""
    parsed = parse_lines(read_table(spark, root, "volcado_sql"))
    parsed_path = f"{out_root}/_lineas.parquet"
    parsed.write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    for table in schemas.OPERATIONAL:
        append_table(typed_rows(parsed, table), out_root, table)
    rejected = parsed.where(~F.col("ok")).join(
        read_table(spark, root, "volcado_sql").select("id_linea", "texto"), "id_linea"
    )
    rejected.select("id_linea", "archivo", "texto", "motivo").write.parquet(
        f"{out_root}/cuarentena_volcado.parquet"
    )
    return parsed.select("id_linea", "tabla", "ok", "valores")


def insert_dump_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the SQL seed lines under `root` into typed tables and a quarantine."""
    return ingest_dump_into(spark, root, scratch_root(spark, "dump"))


# ---------------------------------------------------------------- export


def _literal(col: Column, name: str, dtype: T.DataType) -> Column:
    if name in TIME_COLUMNS:
        text = hms(col)
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.coalesce(col.cast("string"), F.lit("NULL"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    quoted = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.when(col.isNull(), F.lit("NULL")).otherwise(quoted)


def insert_lines(df: DataFrame, table: str) -> DataFrame:
    """(tabla, texto): one INSERT line per row; rows with a line break in any text are refused."""
    fields = schemas.SCHEMAS[table].fields
    text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    clean = F.lit(True)
    for c in text_cols:
        clean = clean & ~F.coalesce(F.col(c).rlike("[\\r\\n]"), F.lit(False))
    head = f"INSERT INTO {table} ({', '.join(f.name for f in fields)}) VALUES ("
    values = F.concat_ws(", ", *[_literal(F.col(f.name), f.name, f.dataType) for f in fields])
    return df.where(clean).select(F.lit(table).alias("tabla"), F.concat(F.lit(head), values, F.lit(");")).alias("texto"))


def write_dump(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write a table's INSERT lines as a text dataset and return the lines read back.

    The lines repeat names and keywords, so the files are compressed with gzip, which readers of text files undo.
    """
    insert_lines(df, table).select("texto").write.text(path, compression="gzip")
    return df.sparkSession.read.text(path).select(F.lit(table).alias("tabla"), F.col("value").alias("texto"))


def insert_dump_export(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the operational tables under `root`, or one `table`, as SQL seed lines in a new folder."""
    folder = scratch_root(spark, "dump")
    tables = schemas.OPERATIONAL if table is None else (table,)
    return reduce(DataFrame.unionByName, [write_dump(read_table(spark, root, t), t, f"{folder}/{t}.sql") for t in tables])


def _quoted_sql(text: str) -> str:
    """DuckDB expression: `text` in single quotes with each quote doubled."""
    return "'''' || replace(" + text + ", '''', '''''') || ''''"


def insert_lines_sql(table: str) -> str:
    """DuckDB SQL giving the same seed lines for `table` (a cross-check of the export)."""
    fields = schemas.SCHEMAS[table].fields
    values = []
    for f in fields:
        c = f.name
        if c in TIME_COLUMNS:
            text = f"printf('%02d:%02d:%02d', {c} // 3600, ({c} % 3600) // 60, {c} % 60)"
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            values.append(f"coalesce(CAST({c} AS VARCHAR), 'NULL')")
            continue
        elif isinstance(f.dataType, T.DateType):
            text = f"strftime({c}, '%Y-%m-%d')"
        else:
            text = f"CAST({c} AS VARCHAR)"
        values.append(f"CASE WHEN {c} IS NULL THEN 'NULL' ELSE {_quoted_sql(text)} END")
    head = f"INSERT INTO {table} ({', '.join(f.name for f in fields)}) VALUES ("
    clean = " AND ".join(
        f"NOT coalesce(regexp_matches({f.name}, '[\\r\\n]'), FALSE)"
        for f in fields if isinstance(f.dataType, T.StringType)
    ) or "TRUE"
    body = " || ', ' || ".join(values)
    return f"SELECT '{table}' AS tabla, '{head}' || {body} || ');' AS texto FROM {table} WHERE {clean}"


INSERT_DUMP_EXPORT_SQL = "\nUNION ALL\n".join(insert_lines_sql(t) for t in schemas.OPERATIONAL)


# ---------------------------------------------------------------- cross-check SQL for parsing

_SQL_VALUE = "'(?:[^']|'')*'|(?i:NULL)|-?[0-9]+(?:[.][0-9]+)?"


def _converts_sql(v: str, column: str, dtype: T.DataType) -> str:
    if column in TIME_COLUMNS:
        return (f"(regexp_full_match({v}, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') "
                f"AND CAST(substr({v}, 1, 2) AS INTEGER) <= 23)")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        return f"(regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {sql_type}) IS NOT NULL)"
    if isinstance(dtype, T.DecimalType):
        return (f"(regexp_full_match({v}, '-?[0-9]+([.][0-9]{{1,2}})?') "
                f"AND TRY_CAST({v} AS DECIMAL(19,2)) IS NOT NULL)")
    if isinstance(dtype, T.DateType):
        return (f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)")
    return "TRUE"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _parse_sql() -> str:
    statement = _sql_literal(_STATEMENT)
    value_list = _sql_literal(rf"\s*(?:{_SQL_VALUE})(?:\s*,\s*(?:{_SQL_VALUE}))*\s*")
    token = _sql_literal(f"({_SQL_VALUE})")
    per_table_values, per_table_names, per_table_conv, per_table_req = [], [], [], []
    for table in schemas.OPERATIONAL:
        fields = schemas.SCHEMAS[table].fields
        names = [f.name for f in fields]
        pos = {n: f"coalesce(list_position(names, '{n}'), 0)" for n in names}
        val = {n: f"(CASE WHEN {pos[n]} > 0 THEN vs[{pos[n]}] END)" for n in names}
        per_table_values.append(f"WHEN t = '{table}' THEN [{', '.join(val[n] for n in names)}]")
        listed = ", ".join(f"'{n}'" for n in names)
        per_table_names.append(f"WHEN t = '{table}' THEN list_bool_and(list_transform(names, lambda c: c IN ({listed})))")
        conv = " AND ".join(f"({val[f.name]} IS NULL OR {_converts_sql(val[f.name], f.name, f.dataType)})" for f in fields)
        per_table_conv.append(f"WHEN t = '{table}' THEN {conv}")
        req = " AND ".join(f"{val[n]} IS NOT NULL" for n in schemas.required_columns(table))
        per_table_req.append(f"WHEN t = '{table}' THEN {req}")
    tables = ", ".join(f"'{t}'" for t in schemas.OPERATIONAL)
    return f"""WITH l AS (
  SELECT id_linea, texto FROM volcado_sql WHERE trim(texto) <> '' AND NOT starts_with(texto, '--')),
p AS (
  SELECT id_linea, regexp_matches(texto, {statement}) AS stmt,
         lower(regexp_extract(texto, {statement}, 1)) AS t,
         regexp_extract(texto, {statement}, 2) AS cols, regexp_extract(texto, {statement}, 3) AS vals
  FROM l),
q AS (
  SELECT *, list_transform(string_split(cols, ','), lambda c: lower(trim(c))) AS names,
         regexp_full_match(vals, {value_list}) AS listed,
         list_transform(regexp_extract_all(vals, {token}, 1),
                        lambda x: CASE WHEN upper(x) = 'NULL' THEN NULL
                                       WHEN starts_with(x, '''') THEN replace(substr(x, 2, length(x) - 2), '''''', '''')
                                       ELSE x END) AS vs
  FROM p),
r AS (
  SELECT *, stmt AND t IN ({tables}) AND listed AND coalesce(CASE {' '.join(per_table_names)} END, FALSE)
              AND len(names) = len(vs) AS well,
         CASE {' '.join(per_table_values)} END AS aligned,
         coalesce(CASE {' '.join(per_table_conv)} END, FALSE) AS converts,
         coalesce(CASE {' '.join(per_table_req)} END, FALSE) AS complete
  FROM q)
SELECT id_linea, CASE WHEN well THEN t END AS tabla, well AND converts AND complete AS ok,
       CASE WHEN well THEN aligned END AS valores
FROM r"""


INSERT_DUMP_INGEST_SQL = _parse_sql()
