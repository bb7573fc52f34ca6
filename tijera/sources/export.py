"""Writing report results as datasets: CSV for people, Parquet for machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.plans.reports import STANDING_REPORTS, standing_report
from tijera.plans.visits import visits
from tijera.sources.tables import scratch_root

# RFC 4180 quoting: a quote inside a field is written twice, so other tools read it back.
# Leading and trailing spaces are data (municipality spellings differ by them), so keep them.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Line breaks within a field stay there, and a null differs from an empty text.
    "multiLine": "true", "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV dataset with a header row and no index column."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def export_reports_to(spark: SparkSession, root: str, out_root: str, fmt: str = "csv") -> DataFrame:
    """Run the eight standing reports and write each as its own dataset named after it.

    Visits are built once and written to a scratch folder, partitioned by year, so
    the eight reports share one de-duplication and the year-bound reports read only their
    year's folder. Returns one row per report with the number of rows written, counted
    from the written dataset itself.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unknown format {fmt!r}")
    shared = f"{scratch_root(spark, 'visits')}/visitas.parquet"
    visits(spark, root).withColumn("anio", F.year("fecha_cita")).write.option("compression", "zstd").partitionBy("anio").parquet(shared)
    v = spark.read.parquet(shared)
    counts = []
    for name in STANDING_REPORTS:
        df = standing_report(spark, root, name, v)
        path = f"{out_root.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, path)
            written = read_csv(spark, path, df.schema)
        else:
            df.write.parquet(path)
            written = spark.read.parquet(path)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "reporte string, filas bigint")


def export_reports(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Export the standing reports over the tables under `root` to a new folder."""
    return export_reports_to(spark, root, scratch_root(spark, "reports"), fmt)


def standing_reports_count_sql(report_sql: dict[str, str]) -> str:
    """DuckDB SQL giving each report's row count, from each report's own SQL."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS reporte, CAST(count(*) AS BIGINT) AS filas FROM ({report_sql[name]}) t"
        for name in STANDING_REPORTS
    )


