"""Delivered files read from their paths: Spark data sources for archives and for plain text files.

An archive gives one partition for each member. Planning reads the archives'
directories alone. Each task then seeks to its own member and reads no other
bytes, so an archive may be of any size. A plain file is cut into byte ranges,
each with the lines that start in it, so even a single huge file is read by many
tasks. Paths may name any store that Arrow opens: local, ``hdfs://``, ``s3://``
or ``gs://``.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import re
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lablake.operators.joins import written
from lablake.sources.archives import CHUNK_SCHEMA, DEFAULT_CHUNK_BYTES, DEFAULT_PIECE_BYTES, chunk_schema
from lablake.sources.members import DAMAGE, STORED, UNREADABLE, chunks_of, data_start, filled_lines, is_plain, kept_members, unpacked
from lablake.sources.shipping import ship_package


@dataclass(frozen=True)
class ArchiveFile:
    """One delivered archive: its id, its name as delivered, when it arrived, and where it lies."""

    origin: int
    name: str
    received: dt.datetime
    path: str


@dataclass
class Member(InputPartition):
    """One member of one archive; without ``info`` the archive's directory can't be read."""

    origin: int
    name: str
    received: int
    path: str
    order: int = -1
    keep: bool = False
    info: zipfile.ZipInfo | None = None


class _Remote(io.RawIOBase):
    """A file that Arrow opened, with the seeking rules of Python's own files."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        place = offset + {io.SEEK_SET: 0, io.SEEK_CUR: self.file.tell(), io.SEEK_END: self.file.size()}[whence]
        if place < 0:
            raise OSError("before the start of the file")
        return self.file.seek(place)

    def readinto(self, buffer) -> int:
        data = self.file.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        self.file.close()
        super().close()


def open_file(path: str) -> io.RawIOBase:
    """Open a file in any store for reading at any place."""
    if re.match(r"[a-z][a-z0-9]+://", path) and not path.startswith("file:"):
        system, inside = fs.FileSystem.from_uri(path)
        return _Remote(system.open_input_file(inside))
    # Local names are taken as they are: they may hold blanks, brackets or percent signs.
    return open(re.sub("^file:/+", "/", path), "rb", buffering=0)


class MemberReader(DataSourceReader):
    def __init__(self, options: dict):
        self.archives = json.loads(options["archives"])
        self.limit = int(options["chunkBytes"])

    def partitions(self) -> list[Member]:
        def members(archive: list) -> list[Member]:
            with open_file(archive[3]) as file:  # a missing file is an error, not a damaged archive
                try:
                    with zipfile.ZipFile(file) as whole:
                        infos = whole.infolist()
                except DAMAGE:
                    return [Member(*archive)]
            return [Member(*archive, order, keep, info) for order, (info, keep) in enumerate(zip(infos, kept_members(infos)))]

        with ThreadPoolExecutor(16) as pool:
            found = [m for own in pool.map(members, self.archives) for m in own]
        return found

    def read(self, member: Member) -> Iterator[pa.RecordBatch]:
        meta = {"origem_id": member.origin, "origem_nome": member.name, "recebido": member.received, "ordem": member.order,
                "membro": member.info and member.info.filename}
        schema = chunk_schema(pa.int64())
        if member.info is None:
            chunks = chunks_of([], UNREADABLE, None, None, False, self.limit)
            yield from (pa.RecordBatch.from_pylist([meta | c], schema=schema) for c in chunks)
            return
        with open_file(member.path) as file:
            method = member.info.compress_type if is_plain(member.info) else STORED
            pieces = self._packed(file, member.info)
            for chunk in chunks_of(pieces, method, member.info.file_size, member.info.CRC, member.keep, self.limit):
                yield pa.RecordBatch.from_pylist([meta | chunk], schema=schema)

    @staticmethod
    def _packed(file: io.RawIOBase, info: zipfile.ZipInfo) -> Iterator[bytes]:
        """The member's packed bytes, in pieces."""
        if not is_plain(info):
            yield from unpacked(file, info, DEFAULT_PIECE_BYTES)
            return
        file.seek(info.header_offset)
        start = data_start(file.read(30), info.header_offset)
        file.seek(start)
        left = info.compress_size
        while left and (piece := file.read(min(left, DEFAULT_PIECE_BYTES))):
            left -= len(piece)
            yield piece


class ZipMembers(DataSource):
    """``spark.read.format("zip_members")``; see :func:`archive_file_chunks`."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return CHUNK_SCHEMA.replace("recebido timestamp", "recebido long")

    def reader(self, schema) -> MemberReader:
        return MemberReader(self.options)


@dataclass
class Ranges(InputPartition):
    """Some neighbouring byte ranges of one plain file."""

    origin: int
    name: str
    received: int
    path: str
    size: int
    numbers: range


class RangeReader(DataSourceReader):
    #: So many ranges go to one task.
    TOGETHER = 16

    def __init__(self, options: dict):
        self.files = json.loads(options["files"])
        self.width = int(options["rangeBytes"])

    def partitions(self) -> list[Ranges]:
        def ranges(file: list) -> list[Ranges]:
            with open_file(file[3]) as source:
                size = source.seek(0, io.SEEK_END)
            count = max(1, -(-size // self.width))
            return [Ranges(*file, size, range(n, min(n + self.TOGETHER, count))) for n in range(0, count, self.TOGETHER)]

        with ThreadPoolExecutor(16) as pool:
            return [r for own in pool.map(ranges, self.files) for r in own]

    def read(self, part: Ranges) -> Iterator[pa.RecordBatch]:
        schema = chunk_schema(pa.int64())
        with open_file(part.path) as source:
            for number in part.numbers:
                lines = self._lines_from(source, number * self.width, min((number + 1) * self.width, part.size))
                count, header = filled_lines(lines, number == 0)
                last = (number + 1) * self.width >= part.size
                row = {
                    "origem_id": part.origin, "origem_nome": part.name, "recebido": part.received, "membro": part.name, "ordem": 0,
                    "parte": number, "dados": lines, "linhas_antes": count, "cabecalho": header and header.decode("utf-8", "replace"),
                    "ultima": last, "manter": True, "intacto": True, "tamanho": part.size if last else None,
                }
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    @staticmethod
    def _lines_from(source: io.RawIOBase, start: int, end: int) -> bytes:
        """The whole lines that start in a range, the last one read to its end."""
        # One byte before the range tells whether a line starts right at it.
        source.seek(max(start - 1, 0))
        data = bytearray()
        while len(data) < end - max(start - 1, 0) and (block := source.read(end - max(start - 1, 0) - len(data))):
            data += block
        if start:
            first = data.find(b"\n") + 1
            if not first or first == len(data):
                return b""  # no line starts before the end of the range
            del data[:first]
        while data and not data.endswith(b"\n") and (block := source.read(1 << 16)):
            data += block[: block.find(b"\n") + 1 or len(block)]
        return bytes(data)


class LineRanges(DataSource):
    """``spark.read.format("line_ranges")``; see :func:`plain_file_ranges`."""

    @classmethod
    def name(cls) -> str:
        return "line_ranges"

    def schema(self) -> str:
        return CHUNK_SCHEMA.replace("recebido timestamp", "recebido long")

    def reader(self, schema) -> RangeReader:
        return RangeReader(self.options)


def _listed(archives: list[ArchiveFile]) -> str:
    """Files as JSON; arrival times in whole microseconds since 1970 in UTC."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = lambda t: (t.astimezone(dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1)
    return json.dumps([[a.origin, a.name, micros(a.received), a.path] for a in archives])


def plain_file_ranges(spark: SparkSession, files: list[ArchiveFile], range_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Chunks of plain text files, one for each byte range.

    ``linhas_antes`` holds the range's own count of lines that aren't blank, and
    ``cabecalho`` its first one; :func:`numbered_ranges` turns both into those of
    the file. There is no SHA-256, as that takes a file in one piece.
    """
    ship_package()
    spark.dataSource.register(LineRanges)
    rows = spark.read.format("line_ranges").option("files", _listed(files)).option("rangeBytes", range_bytes).load()
    return rows.withColumn("recebido", F.timestamp_micros("recebido"))


def numbered_ranges(ranges: DataFrame) -> DataFrame:
    """Give each range of stored ``ranges`` the lines before it in its file, and the file's header.

    Only counts are added up, one row for each range; the bytes stay where they are.
    """
    before = Window.partitionBy("origem_id").orderBy("parte").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("origem_id").orderBy("parte").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranges.select(
        "origem_id",
        "parte",
        F.coalesce(F.sum("linhas_antes").over(before), F.lit(0)).alias("linhas_antes"),
        F.first("cabecalho", ignorenulls=True).over(whole).alias("cabecalho"),
    )
    own = ranges.drop("linhas_antes", "cabecalho")
    return own.join(written(totals, "range-totals"), ["origem_id", "parte"]).select(*ranges.columns)


def archive_file_chunks(spark: SparkSession, archives: list[ArchiveFile], chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Chunks of every member of these archives, as :func:`lablake.sources.archives.checked_chunks` gives them."""
    ship_package()
    spark.dataSource.register(ZipMembers)
    rows = spark.read.format("zip_members").option("archives", _listed(archives)).option("chunkBytes", chunk_bytes).load()
    return rows.withColumn("recebido", F.timestamp_micros("recebido"))
