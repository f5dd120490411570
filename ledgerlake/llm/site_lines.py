"""Drop the lines that a site repeats on many of its pages.

For every host, each line's share of the host's pages is measured over all of
them. Menus, notices and footers have a large share, prose a tiny one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.workspace import new_run_dir


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _of_host(rows: DataFrame, hosts: DataFrame, how: str = "inner") -> DataFrame:
    """Join what is known of each host; a null host is one too."""
    hosts = hosts.withColumnRenamed("host", "of")
    return rows.join(hosts, F.col("host").eqNullSafe(F.col("of")), how).drop("of")


def drop_site_lines(docs: DataFrame, host: str = "source", ratio: float = 0.05) -> DataFrame:
    """Every row, its text without the lines that stand on more than ``ratio`` of
    the host's pages; ``dropped_lines`` counts them.

    Pages with the same set of lines count once. Of the others, one with fewer
    lines of its own than repeated ones counts for the ratio of the two. Near copies
    have hardly any of their own, so a text that a host holds in many versions
    doesn't pass for boilerplate, while a menu stands on pages that differ. On a small
    site a line may be found twice by chance, so the number of its pages must
    exceed the ratio by its own standard error, which no single page does.

    Lines are compared without surrounding spaces; lines of spaces only always
    stay. A null host is a host of its own, a null text stays null, and a text of
    nothing but dropped lines becomes empty. If no page of a host has a line of
    its own, nothing is dropped there. At most (lines per page / ratio) lines of a
    host can be dropped, so the lists joined back are short however large it is.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "site-lines")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")  # written first, so that its size decides how it is joined

    filled = F.filter(F.split("text", "\n", -1), lambda line: F.trim(line) != "")
    lines = F.sort_array(F.array_distinct(F.transform(filled, _line_key)))
    pages = written(docs.select(F.col(host).alias("host"), lines.alias("lines")).distinct(), "pages")
    total = pages.groupBy("host").agg(F.count("*").alias("pages"))
    found = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("found")).filter("found > 1")
    often = _of_host(found, total).filter(F.col("found") - F.sqrt("found") > ratio * F.col("pages"))
    repeated = written(often.groupBy("host").agg(F.collect_set("line").alias("repeated")), "repeated")

    own = F.size(F.array_except("lines", "repeated")) / F.greatest(F.size(F.array_intersect("lines", "repeated")), F.lit(1))
    weighed = _of_host(pages.filter(F.size("lines") > 0), repeated).select("host", F.array_intersect("lines", "repeated").alias("lines"), F.least(own, F.lit(1.0)).alias("own"))
    total = weighed.groupBy("host").agg(F.sum("own").alias("all"))
    shares = weighed.select("host", "own", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.sum("own").alias("own"))
    common = _of_host(shares, total).filter(F.col("own") > ratio * F.col("all"))
    drop = written(common.groupBy("host").agg(F.collect_set("line").alias("drop")), "drop")

    names = [c for c in docs.columns if c != "dropped_lines"]
    text = F.split("row.text", "\n", -1)
    kept = F.filter(text, lambda line: (F.trim(line) == "") | ~F.array_contains("drop", _line_key(line)))
    rows = (
        _of_host(docs.select(F.struct(*names).alias("row"), F.col(host).alias("host")), drop, "left")
        .withColumn("kept", F.when(F.col("drop").isNotNull(), kept))
        .withColumn("dropped", F.coalesce(F.size(text) - F.size("kept"), F.lit(0)))
    )
    left = F.when(F.col("dropped") > 0, F.array_join("kept", "\n")).otherwise(F.col("row.text"))
    return rows.select(*((left if c == "text" else F.col("row")[c]).alias(c) for c in names), F.col("dropped").alias("dropped_lines"))


def documents_without_site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, each source taken as a site, without the lines it repeats."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return drop_site_lines(docs).select("doc_id", "source", "text", "dropped_lines")
