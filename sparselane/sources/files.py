"""Text files as a Spark format that knows the file and number of every line.

After `register(spark)`, `spark.read.format("numbered_lines").load(path)` and
the same with `readStream` give (file, line_no, line) for all files below a
folder, plain and gzipped. A line feed, a carriage return or both together end
a line, and lines count from 1. `file` is the path below the folder as named in
storage. One task reads one file from start to end, which is what lets it count
lines without a second pass; names that begin with "_" or "." are skipped.

A stream takes files by the time of their last change: one that appears must
have changed after all that were there before.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "numbered_lines"
LINES_PER_BATCH = 10_000
LETTERS_PER_BATCH = 1 << 23


class _File(InputPartition):
    def __init__(self, file: str):
        self.file = file


class _Folder:
    """The files below `path`, a local path or a URI."""

    def __init__(self, path: str):
        local = path.removeprefix("file://") if path.startswith("file:///") else path.removeprefix("file:")
        self.local = local if "://" not in local else None
        self.uri = path

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self.local is not None:
            return fs.LocalFileSystem(), self.local.rstrip("/")
        system, root = fs.FileSystem.from_uri(self.uri)
        return system, root.rstrip("/")

    def changes(self) -> dict[str, int]:
        """The time of the last change, in nanoseconds, of each file."""
        system, root = self._open()
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        names = {info.path[len(root) :].lstrip("/"): info.mtime_ns or 0 for info in found if info.is_file}
        return {name: at for name, at in sorted(names.items()) if not any(part[0] in "_." for part in name.split("/"))}

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        system, root = self._open()
        packed = "gzip" if partition.file.endswith(".gz") else None
        with system.open_input_stream(f"{root}/{partition.file}", compression=packed) as stream:
            lines, letters, first = [], 0, 1
            # newline=None ends lines at \n, \r and \r\n
            for line in io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline=None):
                lines.append(line.removesuffix("\n"))
                letters += len(line)
                if len(lines) == LINES_PER_BATCH or letters > LETTERS_PER_BATCH:
                    yield self._batch(partition.file, first, lines)
                    lines, letters, first = [], 0, first + len(lines)
            if lines:
                yield self._batch(partition.file, first, lines)

    def _batch(self, file: str, first: int, lines: list[str]) -> pa.RecordBatch:
        numbers = pa.array(range(first, first + len(lines)), pa.int64())
        columns = [pa.array([file] * len(lines), pa.string()), numbers, pa.array(lines, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["file", "line_no", "line"])


class _Reader(_Folder, DataSourceReader):
    def partitions(self) -> list[_File]:
        return [_File(file) for file in self.changes()]


class _StreamReader(_Folder, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"changed": -1}

    def latestOffset(self) -> dict:
        return {"changed": max(self.changes().values(), default=-1)}

    def partitions(self, start: dict, end: dict) -> list[_File]:
        return [_File(file) for file, at in self.changes().items() if start["changed"] < at <= end["changed"]]


class NumberedLines(DataSource):
    """The format `numbered_lines`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file string, line_no bigint, line string"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session."""
    spark.dataSource.register(NumberedLines)
