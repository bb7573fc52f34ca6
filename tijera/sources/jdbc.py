"""Relational databases as a source of appointments and a target for facts.

Reads are split into parallel key ranges and the key bound is pushed into the database's
own WHERE clause, so only new rows cross the network. Money is converted to numeric and
times of day to seconds inside the source query, because a database may render money by
locale and time as a time type; fractions of a second are dropped. Writes append in
batches and never recreate or truncate the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera import schemas

# Source query: typed columns, with the bound applied by the database.
_EXTRACT = (
    "(SELECT id_cita, id_sede, id_emple, id_cliente, {start} AS hora_inicio, {end} AS hora_fin, fecha_cita, "
    "CAST(total AS NUMERIC(19,2)) AS total FROM {table} WHERE id_cita > {after}) AS delta"
)


def seconds_of_day(column: str) -> str:
    """SQL expression turning a TIME column into whole seconds since midnight."""
    return f"(EXTRACT(HOUR FROM {column}) * 3600 + EXTRACT(MINUTE FROM {column}) * 60 + FLOOR(EXTRACT(SECOND FROM {column})))"


def read_jdbc(
    spark: SparkSession, url: str, table: str = "cita", after_id: int = 0, partitions: int = 8,
    properties: dict | None = None, times_as_seconds: bool = True,
) -> DataFrame:
    """Appointments with id_cita above `after_id`, read in `partitions` parallel key ranges."""
    props = dict(properties or {})
    start = "hora_inicio" if times_as_seconds else seconds_of_day("hora_inicio")
    end = "hora_fin" if times_as_seconds else seconds_of_day("hora_fin")
    query = _EXTRACT.format(table=table, after=int(after_id), start=start, end=end)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id_cita) AS lo, MAX(id_cita) AS hi FROM {table} WHERE id_cita > {int(after_id)}) AS b",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schemas.CITA)
    df = spark.read.jdbc(
        url, query, column="id_cita", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=int(partitions), properties=props,
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CITA.fields])


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append rows to an existing database table in batches of `batch_size`."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(int(batch_size)))
    df.write.mode("append").jdbc(url, table, properties=props)
