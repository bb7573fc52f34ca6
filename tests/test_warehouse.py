import os

import pytest
from pyspark.sql import DataFrame

from tests.helpers import rows_of
from tijera.plans import reports
from tijera.sources import export
from tijera.sources.tables import read_table, table_path

SOURCES = ("cita", "sede_pelu", "clientes", "empleados", "servicio")


def _copy(spark, src, dst, where=None):
    for t in SOURCES:
        df = read_table(spark, src, t)
        if where and t in where:
            df = df.where(where[t])
        df.write.mode("overwrite").parquet(table_path(dst, t))


def _summary(df):
    return {r.table_name: (r.old_mark, r.new_mark, r.rows) for r in df.collect()}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_round_trip(spark, sf001, tmp_root, fmt):
    out = os.path.join(tmp_root, fmt)
    summary = {r.reporte: r.filas for r in export.export_reports_to(spark, sf001, out, fmt).collect()}
    assert set(summary) == set(reports.STANDING_REPORTS)
    for name in reports.STANDING_REPORTS:
        expected = reports.standing_report(spark, sf001, name)
        path = os.path.join(out, name)
        back = export.read_csv(spark, path, expected.schema) if fmt == "csv" else spark.read.parquet(path)
        assert back.columns == expected.columns
        assert rows_of(back) == rows_of(expected)
        assert summary[name] == expected.count()
    assert all(not f.startswith("_c") for f in open(next(
        os.path.join(out, "peak_slot_by_salon", f) for f in os.listdir(os.path.join(out, "peak_slot_by_salon"))
        if f.endswith(".csv"))).readline().split(",")) if fmt == "csv" else True


def test_csv_keeps_commas_quotes_accents(spark, tmp_root):
    # Made-up text with the characters CSV must protect.
    df = spark.createDataFrame([(1, 'a, "b"', "Ñandú"), (2, None, "O'Neil")], "id bigint, t string, u string")
    path = os.path.join(tmp_root, "x")
    export.write_csv(df, path)
    assert rows_of(export.read_csv(spark, path, df.schema)) == rows_of(df)
