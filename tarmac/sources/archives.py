"""Zipped monthly files.

Archives arrive as a binary-file listing ``(path, modification_time, length, content)``, the shape of
Spark's ``binaryFile`` source. Spark has no unzip expression, so one pandas function per partition opens
each archive with ``zipfile`` and yields its members' lines in bounded chunks; everything after that
(header binding, typing, quarantine) is the same DataFrame code as for plain CSV text.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MEMBER_SCHEMA = "path STRING, member STRING, size BIGINT, is_csv BOOLEAN, n_lines BIGINT"
LINE_SCHEMA = "source_file STRING, member STRING, line_no BIGINT, line STRING"
CHUNK_LINES = 50_000


def read_archives(spark: SparkSession, landing: str) -> DataFrame:
    """Zip archives found exactly one folder below ``landing``."""
    return spark.read.format("binaryFile").load(landing.rstrip("/") + "/*/*.zip")


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _count_lines(data: bytes) -> int:
    n = data.count(b"\n")
    return n + (1 if data and not data.endswith(b"\n") else 0)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    csv = _is_csv(info.filename)
                    n = _count_lines(zf.read(info)) if csv else None
                    out.append((path, info.filename, info.file_size, csv, n))
        yield pd.DataFrame(out, columns=["path", "member", "size", "is_csv", "n_lines"]).astype(
            {"size": "int64", "n_lines": "Int64"}
        )


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["source_file", "member", "line_no", "line"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or not _is_csv(info.filename):
                        continue
                    text = zf.read(info).decode("utf-8", errors="replace")
                    lines = text.split("\n")
                    for start in range(0, len(lines), CHUNK_LINES):
                        chunk = lines[start : start + CHUNK_LINES]
                        yield pd.DataFrame(
                            {
                                "source_file": path,
                                "member": info.filename,
                                "line_no": pd.RangeIndex(start + 1, start + 1 + len(chunk)).astype("int64"),
                                "line": chunk,
                            },
                            columns=cols,
                        )


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive, folders included: name, uncompressed size, whether it is CSV data and, for
    CSV members, its number of lines."""
    return archives.select("path", "content").mapInPandas(_members, MEMBER_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """The lines of every CSV member, numbered from 1 within the member; other members are skipped."""
    return archives.select("path", "content").mapInPandas(_lines, LINE_SCHEMA)
