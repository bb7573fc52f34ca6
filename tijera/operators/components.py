"""Connected components of linked records.

Links shrink to stars in turns. In one turn every record hands its larger neighbours over to the smallest record
it knows, in the other its smaller ones. Distances to the smallest record of a component halve or so each time, so
even long chains need few rounds. Each round is an aggregation that finds the smallest neighbour, a join that uses
it, and a checkpoint that cuts the lineage; no record's neighbours are ever gathered in one place. Links are stored in
as many parts as their number asks for, since few links in many parts cost little but the starting of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijera.operators.placement import placed
from tijera.sources.tables import checkpoint_base

# Stored links, of two numbers each, that one task reads.
TASK_LINKS = 500_000


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _rows(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(a, b) for each of the `pairs` of columns in every row."""
    ends = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    return df.select(F.explode(ends).alias("ends")).select("ends.*")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every linked node, where label is the smallest node of its component."""
    checkpoint_base(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = pairs.where("a > b").distinct().checkpoint()
    cores = links.sparkSession.sparkContext.defaultParallelism
    before, after = None, _digest(stars)
    while before != after:
        # A round does not add links, so this number suits what it leaves as well.
        parts = max(cores, -(-after[0] // TASK_LINKS))
        stars = stars.coalesce(parts)
        # One row becomes two by an explode, since a union would evaluate all that is before it twice.
        both = _rows(stars, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _rows(large.join(least, "a"), ("a", "m"), ("b", "m")).where("a > b")
        stars = small.distinct().coalesce(parts).checkpoint()
        before, after = after, _digest(stars)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct().coalesce(parts)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def min_label_components(memberships: DataFrame, node: str = "node", key: str = "gkey", tasks: int | None = None) -> DataFrame:
    """(node, label) for records that share a key with another one; label is the component's smallest node.

    Each record is linked to the smallest one of its key, so no pairs within a key are made. Memberships are placed
    by key once, in `tasks` tasks, where both the smallest record is found and the links are made.
    """
    m = placed(memberships.select(F.col(node).alias("node"), F.col(key).alias("gkey")), "gkey", tasks=tasks)
    first = m.groupBy("gkey").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    links = m.join(first.select("gkey", "first"), "gkey").where("node > first")
    return connected_components(links, "node", "first").withColumnRenamed("node", node)
