"""Read CSV members of ZIP archives straight from storage, in bounded pieces.

``spark.read.format("landed_archives").option("member", name).load(path)`` has one
task per archive. It opens the archive where it lies, decompresses the member as
it reads, and hands records on in batches, so neither the archive nor the member
has to fit in memory. An archive that is broken or lacks the member is named in
the column ``fault`` of a row without a record.
"""

from __future__ import annotations

import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerlake.schema import RAW_FIELDS
from ledgerlake.sources.objects import DEFAULT_MEMBER, field_records, open_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000
_COLUMNS = (*RAW_FIELDS, "path", "fault")


class _Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.root, self.member = options["path"], options.get("member", DEFAULT_MEMBER)

    def partitions(self) -> list[_Archive]:
        store, root = fs.FileSystem.from_uri(self.root)
        found = store.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        return [_Archive(f.path) for f in files if f.is_file and f.path.endswith(".zip")]

    def read(self, partition: _Archive) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.root)
        rows, fault = [], None
        try:
            with store.open_input_file(partition.path) as file, zipfile.ZipFile(file) as archive, archive.open(self.member) as data:
                for record in field_records(open_text(data)):
                    rows.append((*record, partition.path, None))
                    if len(rows) == _BATCH_ROWS:
                        yield _batch(rows)
                        rows = []
        except KeyError:
            fault = f"it has no member {self.member}"
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
            fault = f"it can't be read: {error}"
        if fault:
            rows.append((*[None] * len(RAW_FIELDS), partition.path, fault))
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], list(_COLUMNS))


class LandedArchives(DataSource):
    """Raw records of a member of every archive below a path."""

    @classmethod
    def name(cls) -> str:
        return "landed_archives"

    def schema(self) -> str:
        return ", ".join(f"`{c}` string" for c in _COLUMNS)

    def reader(self, schema) -> _ArchiveReader:
        return _ArchiveReader(dict(self.options))


def archive_records(spark: SparkSession, path: str, member: str = DEFAULT_MEMBER) -> tuple[DataFrame, DataFrame]:
    """Records of all sound archives below ``path``, and the faulty ones as (path, fault).

    An archive whose member breaks off on the way gives none of its records. The
    archives are read twice for that, rather than kept.
    """
    spark.dataSource.register(LandedArchives)
    found = spark.read.format("landed_archives").option("member", member).load(path)
    faulty = found.where(F.col("fault").isNotNull()).select("path", "fault")
    records = found.where(F.col("fault").isNull()).join(faulty, "path", "left_anti")
    return records.select(*RAW_FIELDS, "path"), faulty


def file_line_count(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every CSV file below ``path``, header excluded: path, lines.

    Spark splits large files, so many tasks count one file. Lines end with LF; a
    last one without it counts, and so do blank lines.
    """
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    files = spark.read.options(**options).format("binaryFile").load(path).select("path")
    lines = (
        spark.read.options(**options).text(path, lineSep="\n")
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Metadata paths come encoded and with slashes of their own.
    plain = lambda c: F.regexp_replace(F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
    joined = files.join(lines, plain(F.col("file")) == F.regexp_replace("path", "^file:/+", "file:/"), "left")
    return joined.select("path", F.greatest(F.coalesce("n", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("lines"))
