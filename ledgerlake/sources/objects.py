"""Landed Bronze objects -> raw records.

Input is a DataFrame shaped like ``spark.read.format("binaryFile")`` output
(``path``, ``modified_at``, ``length``, ``content``). CSV objects are parsed
whole; ZIP archives are opened in memory and only the named member is read.

Parsing happens on the executors inside ``mapInPandas``: each object is one
unit of work, objects are spread over tasks, and records leave the Python
worker in bounded Arrow batches. Spark's own CSV reader cannot be used here:
it neither unzips nor binds each object's header by name.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schema import RAW_FIELDS

# The parsing functions below run in executors' Python workers. Shipping this
# module's code by value means workers need only pandas and pyarrow, not an
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MEMBER = "transactions.csv"

# Records are handed back to Spark in batches of at most this many rows.
_BATCH_ROWS = 20_000

SCAN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_FIELDS]
    + [T.StructField("path", T.StringType(), True)]
)

_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("member_found", T.BooleanType(), True),
        T.StructField("header", T.ArrayType(T.StringType()), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("lines", T.LongType(), True),
    ]
)


class MissingMemberError(FileNotFoundError):
    """A ZIP archive lacks the CSV member the ingest expects."""

    def __init__(self, member: str, archives: list[str]):
        super().__init__(f"member '{member}' not found in archive(s): {', '.join(archives)}")
        self.member = member
        self.archives = archives


def _is_zip(path: str) -> bool:
    return path.lower().endswith(".zip")


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


#: What reading a damaged archive or member raises.
BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def _open_csv(path: str, content: bytes, member: str) -> BinaryIO | None:
    """The CSV of an object, to be read piece by piece: the object itself or its
    archive member, None when it has no such member."""
    if not _is_zip(path):
        return io.BytesIO(content)
    try:
        return zipfile.ZipFile(io.BytesIO(content)).open(member)
    except KeyError:
        return None


def open_text(data: BinaryIO) -> io.TextIOWrapper:
    """UTF-8 text with line ends as they are, without a byte order mark."""
    return io.TextIOWrapper(data, encoding="utf-8-sig", errors="replace", newline="")


def _records(text: Iterable[str]) -> tuple[list[str], Iterator[list[str]]]:
    """Header names and the data records that follow; blank lines give no record.

    Quoted fields keep their commas and line breaks; CR LF ends a line like LF.
    """
    csv.field_size_limit(sys.maxsize)  # no field is too long
    reader = csv.reader(text)
    header = next(reader, None) or []
    return header, (rec for rec in reader if rec)


def field_records(text: Iterable[str]) -> Iterator[tuple[str | None, ...]]:
    """The raw fields of each record, found by header name; an empty field is None."""
    header, records = _records(text)
    position = {}
    for i, name in enumerate(header):
        position.setdefault(name, i)
    index = [position.get(c) for c in RAW_FIELDS]
    for rec in records:
        width = len(rec)
        yield tuple((rec[i] or None) if i is not None and i < width else None for i in index)


class _Lines(io.RawIOBase):
    """Counts physical data lines of what is read through it: LF-ended ones and an
    unended last one, minus the header."""

    def __init__(self, data: BinaryIO):
        self.data, self.ended, self.last = data, 0, b"\n"

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        piece = self.data.read(len(buffer))
        buffer[: len(piece)] = piece
        self.ended, self.last = self.ended + piece.count(b"\n"), piece[-1:] or self.last
        return len(piece)

    def count(self) -> int:
        return max(self.ended + (self.last != b"\n") - 1, 0)


def _scan_objects(batches: Iterator[pd.DataFrame], member: str) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data = _open_csv(path, content, member)
            if data is None:
                raise MissingMemberError(member, [path])
            for rec in field_records(open_text(data)):
                out.append((*rec, path))
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=SCAN_SCHEMA.fieldNames())
                    out = []
    if out:
        yield pd.DataFrame(out, columns=SCAN_SCHEMA.fieldNames())


def _object_facts(batches: Iterator[pd.DataFrame], member: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                data = _open_csv(path, content, member)
                if data is None:
                    rows.append((path, False, None, None, None))
                    continue
                lines = _Lines(data)
                header, records = _records(open_text(io.BufferedReader(lines, 1 << 16)))
                rows.append((path, True if _is_zip(path) else None, header, sum(1 for _ in records), lines.count()))
            except BROKEN:
                rows.append((path, False, None, None, None))
        yield pd.DataFrame(rows, columns=_FACTS_SCHEMA.fieldNames())


def _readable(content: bytes, member: str) -> bool:
    """Whether an archive holds the member, whole."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(member) as data:
            while data.read(1 << 20):
                pass
        return True
    except (KeyError, *BROKEN):
        return False


def _member_listing(batches: Iterator[pd.DataFrame], member: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_readable(content, member) for content in batch["content"]]
        yield pd.DataFrame({"path": batch["path"], "member_found": found})


def read_landed_objects(spark, path: str, pattern: str = "*.{csv,zip,CSV,ZIP}") -> DataFrame:
    """Landed objects under ``path`` (searched recursively) as path, modified_at, length, content.

    Spark's binaryFile source lists the objects on the driver and reads each
    object's bytes in a task; the result feeds the scans below unchanged.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def csv_objects(objects: DataFrame) -> DataFrame:
    """Objects whose path ends in .csv."""
    return objects.where(F.lower(F.col("path")).endswith(".csv"))


def zip_objects(objects: DataFrame) -> DataFrame:
    """Objects whose path ends in .zip."""
    return objects.where(F.lower(F.col("path")).endswith(".zip"))


def _scan(objects: DataFrame, member: str) -> DataFrame:
    return objects.select("path", "content").mapInPandas(
        lambda it: _scan_objects(it, member), SCAN_SCHEMA
    )


def csv_object_scan(objects: DataFrame) -> DataFrame:
    """Raw records of every landed CSV object, fields bound by each object's header.

    Reordered columns land in the right fields, extra columns are dropped, an
    empty field is NULL and other text is kept exactly. Repeats are kept.
    """
    return _scan(csv_objects(objects), DEFAULT_MEMBER)


def archives_missing_member(objects: DataFrame, member: str = DEFAULT_MEMBER) -> DataFrame:
    """Paths of ZIP archives that lack ``member`` or can't be read."""
    schema = T.StructType(
        [T.StructField("path", T.StringType(), True), T.StructField("member_found", T.BooleanType(), True)]
    )
    listing = zip_objects(objects).select("path", "content").mapInPandas(
        lambda it: _member_listing(it, member), schema
    )
    return listing.where(~F.col("member_found")).select("path")


@dataclass(frozen=True)
class ZipScan:
    """Records read from archives, and the archives skipped for lacking the member."""

    records: DataFrame
    skipped: DataFrame


def zip_member_scan(objects: DataFrame, member: str = DEFAULT_MEMBER, skip_missing: bool = False) -> ZipScan:
    """Raw records of the named CSV member of each landed ZIP archive.

    Other members (a manifest, say) are ignored. An archive without the member
    raises :class:`MissingMemberError` naming the member and the archive,
    unless ``skip_missing``, in which case it is left out and listed in
    ``skipped``; so is one that is damaged. The check runs before the scan.
    """
    zips = zip_objects(objects)
    missing = archives_missing_member(zips, member)
    if not skip_missing:
        if shown := [r["path"] for r in missing.collect()]:  # a short text per faulty archive
            raise MissingMemberError(member, shown)
        return ZipScan(records=_scan(zips, member), skipped=missing)
    kept = zips.join(missing, "path", "left_anti")
    return ZipScan(records=_scan(kept, member), skipped=missing)


def raw_line_count(objects: DataFrame, member: str = DEFAULT_MEMBER) -> DataFrame:
    """Physical data lines (header excluded) per CSV object and per archive member.

    A CR before LF belongs to its line, blank lines count, and a quoted line
    break counts twice, so lines can exceed records. CSV objects are counted in
    the JVM; archives are opened in Python. NULL when an archive lacks the member.
    """
    text = F.col("content").cast("string")
    lf = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    unended = F.when((F.length(text) > 0) & ~text.endswith(F.lit("\n")), 1).otherwise(0)
    plain = csv_objects(objects).select(
        "path", F.greatest(lf + unended - F.lit(1), F.lit(0)).cast("bigint").alias("lines")
    )
    zipped = object_facts(zip_objects(objects), member).select("path", "lines")
    return plain.unionByName(zipped)


def object_facts(objects: DataFrame, member: str = DEFAULT_MEMBER) -> DataFrame:
    """Per CSV object or archive: member found, header names, record and line counts."""
    return objects.select("path", "content").mapInPandas(lambda it: _object_facts(it, member), _FACTS_SCHEMA)


def bronze_object_validation(objects: DataFrame, member: str = DEFAULT_MEMBER) -> DataFrame:
    """Check each landed object before ingestion.

    kind is csv or zip; member_found is NULL for CSV; missing_columns lists the
    raw fields absent from the header (in field order) and extra_columns the
    header names that are not fields (in header order); valid means the member
    is not missing, no field is missing and there is at least one record. An
    archive that can't be read counts as lacking the member.
    """
    fields = F.array(*[F.lit(c) for c in RAW_FIELDS])
    kind = F.when(F.lower(F.col("path")).endswith(".zip"), F.lit("zip")).when(
        F.lower(F.col("path")).endswith(".csv"), F.lit("csv")
    )
    facts = object_facts(objects.where(kind.isNotNull()), member)
    missing = F.when(F.col("header").isNotNull(), F.filter(fields, lambda c: ~F.array_contains(F.col("header"), c)))
    extra = F.when(F.col("header").isNotNull(), F.filter(F.col("header"), lambda h: ~F.array_contains(fields, h)))
    checked = facts.select(
        "path",
        F.when(F.lower(F.col("path")).endswith(".zip"), F.lit("zip")).otherwise(F.lit("csv")).alias("kind"),
        "member_found",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        "records",
    )
    valid = (
        F.coalesce(F.col("member_found"), F.lit(True))
        & F.coalesce(F.size("missing_columns") == 0, F.lit(False))
        & F.coalesce(F.col("records") > 0, F.lit(False))
    )
    return checked.withColumn("valid", valid)


def bronze_records(objects: DataFrame, member: str = DEFAULT_MEMBER) -> ZipScan:
    """Records of every CSV object plus those of every archive holding the member.

    Archives lacking the member are skipped and listed in ``skipped``.
    """
    zipped = zip_member_scan(objects, member, skip_missing=True)
    return ZipScan(records=csv_object_scan(objects).unionByName(zipped.records), skipped=zipped.skipped)
