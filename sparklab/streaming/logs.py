"""Log files that grow while they are read, as a stream of finished lines.

Progress is the place after the last line feed of each file, kept in the
stream's checkpoint.  A line that isn't finished waits for the next batch, so
each is delivered once and whole, also after a stop and restart."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

_BLOCK = 1 << 20


class _Stretch(NamedTuple):
    """The lines of a file that begin in ``[first, last)``; those before
    ``start`` have been read, and the last finished one ends at ``end``."""
    file: str
    start: int
    first: int
    last: int
    end: int


class GrowingLines(DataSource):
    """Format ``growing_lines``: the files right under the folder ``path`` that
    end in ``suffix`` (default ``.log``), a row per line with the file's name
    and the place of its first byte.  Files may only grow.  A long stretch is
    read in parts of ``part_bytes``.  Bytes that aren't UTF-8 are replaced."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file string, byte_offset bigint, text string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"], self.options.get("suffix", ".log"), int(self.options.get("part_bytes", 1 << 26)))


class _Reader(DataSourceStreamReader):
    def __init__(self, path: str, suffix: str, part_bytes: int):
        self.path, self.suffix, self.part_bytes = path, suffix, part_bytes

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """For each file the place after its last line feed."""
        files, folder = self._folder()
        out = {}
        for info in files.get_file_info(fs.FileSelector(folder)):
            if info.is_file and info.base_name.endswith(self.suffix):
                with files.open_input_file(info.path) as file:
                    end = info.size
                    while end:
                        begin = max(0, end - _BLOCK)
                        file.seek(begin)
                        at = file.read(end - begin).rfind(b"\n")
                        if at >= 0:
                            out[info.base_name] = begin + at + 1
                            break
                        end = begin
        return out

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(tuple(_Stretch(file, begin, at, min(at + self.part_bytes, last), last)))
                for file, last in end.items() if last > (begin := start.get(file, 0))
                for at in range(begin, last, self.part_bytes)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        part = _Stretch(*partition.value)
        files, folder = self._folder()
        with files.open_input_file(f"{folder}/{part.file}") as file:
            at = part.first
            if at > part.start:  # a line begins here if the byte before is a line feed
                file.seek(at - 1)
                at -= 1
                while (block := file.read(min(_BLOCK, part.end - at))) and (found := block.find(b"\n")) < 0:
                    at += len(block)
                at = at + found + 1 if block else part.end
                file.seek(at)
            else:
                file.seek(at)
            held, place = [], at
            while at < part.last and place < part.end:
                block = file.read(min(_BLOCK, part.end - place))
                place += len(block)
                *lines, rest = block.split(b"\n")
                if not lines:
                    held.append(rest)
                    continue
                lines[0], held = b"".join([*held, lines[0]]), [rest]
                offsets = []
                for line in lines:
                    if at >= part.last:
                        break
                    offsets.append(at)
                    at += len(line) + 1
                texts = [line.decode("utf-8", "replace") for line in lines[:len(offsets)]]
                yield pa.record_batch([pa.array([part.file] * len(texts), pa.string()), pa.array(offsets, pa.int64()),
                                       pa.array(texts, pa.string())], names=["file", "byte_offset", "text"])


def growing_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A streaming read of the log files in ``path``."""
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").options(path=path, **options).load()


def follow_logs(spark: SparkSession, path: str, sink: str, checkpoint: str, trigger: dict | None = None,
                **options: str) -> StreamingQuery:
    """Deliver each finished line to Parquet files in ``sink`` once.
    ``trigger`` takes the arguments of Spark's own, by default every 10
    seconds; a restart with the same ``checkpoint`` goes on where it stopped."""
    return (growing_lines(spark, path, **options).writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())
