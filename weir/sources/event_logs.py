"""Spark event logs as (log_file, line) rows: plain, zstd-compressed or rolling.

Spark 4 writes event logs by default as rolling folders (``eventlog_v2_<app>``) of
zstd-compressed files of bounded size.  Spark itself finds and opens the files, on any storage
that the cluster can read: plain logs as text, cut into many tasks, and compressed ones whole,
which are then unpacked as a stream.  All files of a rolling log are attributed to their
application folder, since stage ids restart per application.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BATCH = 8192
_COMPRESSED = r"\.(zstd|zst|lz4|lzf|snappy)(\.inprogress)?$"


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    def lines_of(log: str, lines: list[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.repeat(pa.scalar(log), len(lines)), pa.array(lines, pa.string())], names=["log_file", "line"])

    for batch in batches:
        for log, content in zip(batch.column("log_file").to_pylist(), batch.column("content")):
            packed = pa.BufferReader(content.as_buffer())
            stream = zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True)
            lines = []
            for line in io.TextIOWrapper(io.BufferedReader(stream), encoding="utf-8", errors="replace", newline="\n"):
                lines.append(line.rstrip("\r\n"))
                if len(lines) == LINES_PER_BATCH:
                    yield lines_of(log, lines)
                    lines = []
            if lines:
                yield lines_of(log, lines)


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Event-log lines under ``path`` with the address of the log (application) they belong to.

    Compressed logs must be zstd; other codecs raise.
    """
    name, file = F.col("_metadata.file_name"), F.col("_metadata.file_path")
    folder = F.regexp_extract(file, r"^(.*/eventlog_v2_[^/]*)/[^/]*$", 1)
    log = F.when(folder != "", folder).otherwise(F.regexp_replace(file, r"\.inprogress$", "")).alias("log_file")
    is_log, compressed = ~name.startswith("appstatus_"), name.rlike(_COMPRESSED)
    files = spark.read.option("recursiveFileLookup", "true")

    plain = files.format("text").load(path).where(is_log & ~compressed).select(log, F.col("value").alias("line"))
    known = name.rlike(r"\.zstd?(\.inprogress)?$")
    content = F.when(known, F.col("content")).otherwise(F.raise_error(F.concat(file, F.lit(": unsupported event-log codec"))))
    packed = files.format("binaryFile").load(path).where(is_log & compressed).select(log, content.alias("content"))
    return plain.union(packed.mapInArrow(_unpack, "log_file string, line string"))
