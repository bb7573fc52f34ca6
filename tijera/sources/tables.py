"""Reading and appending the library's tables.

A table lives at ``{root}/{name}.parquet`` (a single file or a directory of part files).
Every read applies the declared schema from :mod:`tijera.schemas`; a table that has not
been written yet reads as an empty frame with that schema, so a first incremental load
and a later one run the same plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera import schemas


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one table with its declared schema; a missing table is an empty frame."""
    schema = schemas.SCHEMAS[table]
    path = table_path(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_table(df: DataFrame, root: str, table: str) -> None:
    """Append rows to a table, aligning columns by name to the declared schema.

    The fact table is partitioned by ``anio`` so year filters prune whole folders, and
    rows are clustered by key inside each file so Parquet min/max statistics skip row
    groups for key-bound scans.
    """
    schema = schemas.SCHEMAS[table]
    aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    key = schemas.PRIMARY_KEYS.get(table)
    writer_df = aligned.sortWithinPartitions(*key) if key else aligned
    writer = writer_df.write.mode("append").option("compression", "zstd")
    if table == "factcitas":
        writer = writer.partitionBy("anio")
    writer.parquet(table_path(root, table))


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the session's shared checkpoint location.

    Jobs that must materialise intermediate tables (warehouse loads, exports, stream
    checkpoints) write below ``spark.checkpoint.dir`` so that every executor sees them.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/tijera-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_base(spark: SparkSession) -> str:
    """The checkpoint folder named by the session, set up on first use.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system. Only a local
    session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    local = tempfile.mkdtemp(prefix="tijera-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
