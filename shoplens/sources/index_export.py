"""An exported search index as a Spark data source.

An export has one folder for each day's index, named ``<index>-yyyy-MM-dd``,
with files of JSON lines: doc_id, message, tags and source.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shoplens.session import ship_code
from shoplens.sources.readers import select_index_messages

#: Bytes of a file that one task reads.
SLICE_BYTES = 64 << 20
#: Documents in one Arrow batch.
BATCH_ROWS = 5_000
COLUMNS = pa.schema([("doc_id", pa.int64()), ("message", pa.string()), ("tags", pa.list_(pa.string())), ("source", pa.string())])


@dataclass
class Slice(InputPartition):
    """The lines of a file that start in a range of bytes."""

    path: str
    start: int
    end: int


class IndexExportReader(DataSourceReader):
    """Reads the folders of one day, or of all, and parses only lines that name the tag."""

    def __init__(self, location: str, index: str, day: str, tag: str | None):
        self.location, self.index, self.day, self.tag = location, index, day, tag

    def partitions(self) -> list[Slice]:
        """Slices of the files to read; none if the index is missing."""
        system, root = fs.FileSystem.from_uri(self.location)
        prefix = f"{self.index}-{self.day}"
        folders = [f.path for f in system.get_file_info(fs.FileSelector(root, allow_not_found=True))
                   if f.type == fs.FileType.Directory and f.base_name.startswith(prefix)]
        files = [f for folder in folders for f in system.get_file_info(fs.FileSelector(folder)) if f.base_name.endswith(".json")]
        slices = [Slice(f.path, at, min(at + SLICE_BYTES, f.size)) for f in files for at in range(0, f.size, SLICE_BYTES)]
        return slices or [Slice("", 0, 0)]

    def lines(self, part: Slice) -> Iterator[bytes]:
        """The lines that start in a slice, read to their ends."""
        system, _ = fs.FileSystem.from_uri(self.location)
        with io.BufferedReader(system.open_input_file(part.path), 1 << 20) as file:
            if part.start:
                file.seek(part.start - 1)
                file.readline()  # the slice before reads the line that is open here
            while file.tell() < part.end and (line := file.readline()):
                yield line

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        """Documents as Arrow batches; lines that are no JSON objects are left out."""
        if not partition.path:
            return
        for group in batched(self.lines(partition), BATCH_ROWS):
            docs = [doc for line in group if (doc := self.parse(line)) is not None]
            yield pa.RecordBatch.from_pylist(docs, COLUMNS)

    def parse(self, line: bytes) -> dict | None:
        """The document in a line; None without the tag.  Only escaped tags need parsing to be told apart."""
        if self.tag is not None and self.tag.encode() not in line and b"\\" not in line:
            return None
        try:
            doc = json.loads(line)
        except ValueError:
            return None
        wanted = isinstance(doc, dict) and (self.tag is None or self.tag in (doc.get("tags") or []))
        return doc if wanted else None


class IndexExport(DataSource):
    """Format ``index_export`` with the options path, index, day (yyyy-MM-dd, default all) and tag (default all)."""

    @classmethod
    def name(cls) -> str:
        return "index_export"

    def schema(self) -> str:
        return "doc_id bigint, message string, tags array<string>, source string"

    def reader(self, schema) -> IndexExportReader:
        options = self.options
        return IndexExportReader(options["path"], options["index"], options.get("day", ""), options.get("tag"))


def read_index_day(spark: SparkSession, location: str, index: str, tag: str, day: str) -> DataFrame:
    """One day's messages of one tag from an export of many days: doc_id and message.

    Files of other days are never opened, and a missing index gives no rows.
    """
    ship_code(spark)
    spark.dataSource.register(IndexExport)
    docs = spark.read.format("index_export").options(index=index, day=day, tag=tag).load(location)
    return select_index_messages(docs, tag, day)
