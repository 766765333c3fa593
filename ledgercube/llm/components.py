"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every id in ``links`` (columns a and b); a component
    is named by its smallest id.

    Every id takes the smallest name among its neighbours, then the name that
    this name has taken, until nothing changes.  Each step is written below
    ``folder``, and joins read plain tables, so Spark can split a much-linked id.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    both.distinct().write.parquet(f"{folder}/links")
    edges = spark.read.parquet(f"{folder}/links")
    names = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    step = 0
    while True:
        seen = Observation()
        names = names.observe(seen, F.count_if("changed").alias("changed")) if step else names
        names.write.parquet(f"{folder}/names-{step}")
        names = spark.read.parquet(f"{folder}/names-{step}").select("id", "component")
        if step and not seen.get["changed"]:
            return names
        offered = edges.join(names.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(
            F.min("component").alias("offer")
        )
        lower = names.join(offered, "id").withColumn("lower", F.least("component", "offer"))
        jump = names.select(F.col("id").alias("lower"), F.col("component").alias("next"))
        names = lower.join(jump, "lower").select(
            "id", F.least("lower", "next").alias("component"), (F.least("lower", "next") < F.col("component")).alias("changed")
        )
        step += 1
