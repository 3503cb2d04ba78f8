"""Digests of files too large to be read as one value.

Spark reads a whole file into one value only up to 2 GiB. Larger files are read as lines, each file in
one task and in order, and hashed as they pass, so memory doesn't depend on the size of a file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import session as S
from sluice.functions import files as FF
from sluice.functions.files import escape_glob

#: Readers of lines leave out a byte-order mark at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
DIGESTS = "file bigint, content_hash string, head binary"


class Digest:
    """Hash and first lines of one file, from its lines. Each comes with a line break, the last one perhaps wrongly."""

    def __init__(self, file: int, size: int, mark: bytes):
        self.file, self.size, self.read, self.mark, self.head = file, size, len(mark), mark, b""
        self.hash = sha256(mark)

    def add(self, lines: pa.Array) -> None:
        if not self.head.strip():
            self.head += b"".join(first_lines(lines))
        width = np.int64 if pa.types.is_large_binary(lines.type) else np.int32
        start, end = np.frombuffer(lines.buffers()[1], width)[[lines.offset, lines.offset + len(lines)]].tolist()
        if self.read > len(self.mark):
            self.hash.update(b"\n")
        self.hash.update(memoryview(lines.buffers()[2])[start : end - 1])
        self.read += end - start

    def result(self) -> pa.RecordBatch:
        missing = self.size - self.read + 1
        if missing not in (0, 1):
            raise ValueError(f"read {self.read} of {self.size} bytes; compressed files of this size cannot be hashed")
        self.hash.update(b"\n" * missing)
        values = self.file, self.hash.hexdigest(), self.mark + self.head
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["file", "content_hash", "head"])


def first_lines(lines: pa.Array) -> Iterator[bytes]:
    """The blank lines in front and the line behind them."""
    for line in lines:
        yield line.as_py()
        if line.as_py().strip():
            return


def _digests(batches: Iterator[pa.RecordBatch], mark: bytes) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        file = batch.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(file[1:] != file[:-1]) + 1).tolist()] if len(file) else []
        for start, end in zip(starts, [*starts[1:], len(file)]):
            if now is None or now.file != file[start]:
                if now is not None:
                    yield now.result()
                now = Digest(int(file[start]), batch.column(1)[start].as_py(), mark)
            now.add(batch.column(2).slice(start, end - start))
    if now is not None:
        yield now.result()


def stream_digests(spark: SparkSession, paths: list[str], largest: int) -> DataFrame:
    """``file`` (``xxhash64`` of the reader's path), ``content_hash`` (SHA-256) and ``head`` (the lines up to the first that isn't blank) of each file.

    ``largest`` is the size of the largest file. Compressed files are refused, as lines can't be read from their bytes.
    """
    # A session of its own, whose splits are large enough to hold any of the files whole.
    whole = spark.newSession()
    for conf in ("maxPartitionBytes", "openCostInBytes"):
        whole.conf.set(f"spark.sql.files.{conf}", str(largest))
    target = S.work_dir(spark, "digests")
    marked = {path: _starts_with_mark(spark, path) for path in paths}
    for mark in (b"", BYTE_ORDER_MARK):
        chosen = [escape_glob(path) for path in paths if marked[path] == bool(mark)]
        if chosen:
            lines = whole.read.option("lineSep", "\n").text(chosen)
            line = F.concat(F.col("value").cast("binary"), F.lit(b"\n"))
            file, size = F.xxhash64(FF.file_meta(lines, "file_path")), FF.file_meta(lines, "file_size")
            rows = lines.select(file.alias("file"), size.alias("size"), line.alias("line"))
            rows.mapInArrow(lambda batches, mark=mark: _digests(batches, mark), DIGESTS).write.mode("append").parquet(target)
    return spark.read.schema(DIGESTS).parquet(target)


def _starts_with_mark(spark: SparkSession, path: str) -> bool:
    """Whether a file starts with a byte-order mark; reads three bytes."""
    stream = S.hadoop_fs(spark, path).open(S.hadoop_path(spark, path))
    try:
        return bytes(max(stream.read(), 0) for _ in BYTE_ORDER_MARK) == BYTE_ORDER_MARK
    finally:
        stream.close()


def parquet_schema(spark: SparkSession, path: str) -> str:
    """The columns of one Parquet file, as JSON pairs of name and type; reads its footer only."""
    return json.dumps([[f.name, f.dataType.simpleString().upper()] for f in spark.read.parquet(path).schema])
