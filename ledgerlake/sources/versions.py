"""Tables that change in one step, so that readers find the old or the new one whole.

Data goes into fresh folders first. What the table consists of is told by small
numbered files below ``_versions``, and the highest number counts. Such a file
appears under its name by a single rename, after all its data is complete: a run
that stops before leaves the table as it was, one that stops after has replaced it.

A table may have parts (event weeks, say). A new version then names new folders
for the parts that changed and keeps those of all others. Old folders stay until
the table's owner removes them, since a reader may still be at work on them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSIONS = "_versions"


class ConcurrentChangeError(RuntimeError):
    """Another run has changed the table since this one read it."""


class Version(NamedTuple):
    """What a table consists of: a folder per part, '' being the part of a table without any."""

    number: int
    parts: dict[str, str]
    schema: StructType


def _file_context(spark: SparkSession, path: str) -> tuple:
    """Hadoop's access to the storage that holds ``path``, whatever its scheme."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return fs, fs.FileContext.getFileContext(fs.Path(path).getFileSystem(conf).getUri(), conf)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, context = _file_context(spark, path)
    folder = fs.Path(path)
    return [s.getPath().getName() for s in context.util().listStatus(folder)] if context.util().exists(folder) else []


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version that counts now, or None where no table was stored this way."""
    numbers = [int(n) for n in _names(spark, f"{path}/{_VERSIONS}") if n.isdigit()]
    if not numbers:
        return None
    text = spark.read.text(f"{path}/{_VERSIONS}/{max(numbers):020d}", wholetext=True).first()[0]
    found = json.loads(text)
    return Version(max(numbers), found["parts"], StructType.fromJson(found["schema"]))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    """Let a version count: write its file aside, then rename it."""
    fs, context = _file_context(spark, path)
    folder = f"{path}/{_VERSIONS}"
    aside = fs.Path(f"{folder}/_{uuid.uuid4().hex}")
    store = aside.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(aside)
    out.write(json.dumps({"parts": version.parts, "schema": version.schema.jsonValue()}).encode())
    out.close()
    keep = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)  # never over an existing file
    try:
        context.rename(aside, fs.Path(f"{folder}/{version.number:020d}"), keep)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            raise ConcurrentChangeError(f"{path} was changed by another run; start again from its new state") from error
        raise


def read_table(spark: SparkSession, path: str, parts: Iterable[object] | None = None) -> DataFrame:
    """The table as it is now, or only some of its parts; a plain Parquet folder is read as such."""
    version = current_version(spark, path)
    if version is None:
        return spark.read.parquet(path)
    wanted = version.parts if parts is None else [str(p) for p in parts]
    folders = [f"{path}/{version.parts[p]}" for p in wanted if p in version.parts]
    return spark.read.schema(version.schema).parquet(*folders) if folders else spark.createDataFrame([], version.schema)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table with ``df``, which may have been read from it."""
    spark, before, folder = df.sparkSession, current_version(df.sparkSession, path), f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    _publish(spark, path, Version(before.number + 1 if before else 0, {"": folder}, df.schema))
    return read_table(spark, path)


def replace_parts(
    df: DataFrame, path: str, part: str, keep_others: bool = True, emptied: Iterable[object] = ()
) -> DataFrame:
    """Replace the parts that ``df`` has rows of, by its column ``part``, which isn't stored.

    A part gets few files, yet a large one is split. Without ``keep_others`` the
    table then has no parts but these; parts named in ``emptied`` go unless ``df`` has rows of them.
    """
    spark, before, folder = df.sparkSession, current_version(df.sparkSession, path), f"data-{uuid.uuid4().hex}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(f"{path}/{folder}")
    written = {n.split("=", 1)[1]: f"{folder}/{n}" for n in _names(spark, f"{path}/{folder}") if n.startswith(f"{part}=")}
    gone = {str(p) for p in emptied}
    others = {p: f for p, f in before.parts.items() if p not in gone} if before and keep_others else {}
    _publish(spark, path, Version(before.number + 1 if before else 0, {**others, **written}, df.drop(part).schema))
    return read_table(spark, path)
