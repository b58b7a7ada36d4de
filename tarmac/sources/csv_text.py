"""Monthly CSV files as text lines, with fields bound by header name.

Input is a table of lines ``(file keys..., line_no, line)``: the ``csv_lines`` table, lines extracted from
zip members, or a stream of landed files. Line 1 of each file is its header. A data line is split with
standard CSV quoting (a comma inside quotes is data) by one regular expression, JVM-side. Each file's
header becomes a small layout row (field count and the position of every wanted name); data lines join
their file's layout, so files with different column orders bind correctly. The layout side has one row
per file and is broadcast by adaptive execution when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.parse import integer, strip_last
from tarmac.sources.ontime import CSV_FIELDS, FLIGHT_COLUMNS, typed_columns

# The header fields the flight jobs read, in output order.
RAW_FIELDS = [
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "UniqueCarrier",
    "FlightNum",
    "Origin",
    "OriginCityName",
    "Dest",
    "DestCityName",
    "CRSDepTime",
    "DepDelay",
    "ArrDelay",
    "Cancelled",
]

# One CSV field after its separating comma: a quoted run with doubled quotes inside, or bare text.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_split(line) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)


def csv_unquote(field: Column) -> Column:
    """A field's text: surrounding quotes removed and doubled quotes undone; not trimmed."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _line_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", strip_last(F.col("line"), "\r"))


def layouts(lines: DataFrame, file_keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per file, the header's field count and the 1-based position of each of ``names`` (0 if absent)."""
    headers = _line_text(lines.where(F.col("line_no") == 1)).select(
        *file_keys, F.transform(csv_split("_text"), lambda f: F.trim(csv_unquote(f))).alias("_names")
    )
    return headers.select(
        *file_keys,
        F.size("_names").alias("_header_n"),
        *[F.array_position("_names", n).cast("int").alias(f"_at_{n}") for n in names],
    )


def bind_fields(lines: DataFrame, file_keys: Sequence[str], names: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """One row per non-empty data line: file keys, ``line_no``, ``line``, ``_n`` (its field count),
    ``_header_n``, and each of ``names`` as unquoted text, null when empty or missing from a short line.

    A data line whose file has no header among ``lines`` can't be bound; it raises an error.
    """
    data = _line_text(lines.where(F.col("line_no") > 1)).where(F.col("_text") != "")
    data = data.select(*file_keys, "line_no", "line", csv_split("_text").alias("_f"))
    bound = data.join(layouts(lines, file_keys, names), list(file_keys), "left")
    headless = F.raise_error(F.concat(F.lit("no header line for file "), F.concat_ws(" ", *file_keys)))
    line_no = F.when(F.col("_header_n").isNull(), headless.cast("bigint")).otherwise(F.col("line_no")).alias("line_no")

    def field(n: str) -> Column:
        raw = F.get(F.col("_f"), F.col(f"_at_{n}") - 1)
        text = csv_unquote(raw)
        return F.when(text != "", text).alias(n)

    return bound.select(*file_keys, line_no, "line", F.size("_f").alias("_n"), "_header_n", *[field(n) for n in names])


def scan_raw(lines: DataFrame, file_key: str = "file_name") -> DataFrame:
    """Every non-empty data line as text fields bound by header name; short lines included."""
    return bind_fields(lines, [file_key]).select(file_key, "line_no", *RAW_FIELDS)


def is_short(bound: DataFrame) -> Column:
    """A data line with fewer fields than its file's header."""
    return F.col("_n") < F.col("_header_n")


def typed_from_bound(bound: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Typed flights (plus ``year`` and ``month`` of the file row) from bound text fields."""
    cols = typed_columns(CSV_FIELDS)
    return bound.select(
        *file_keys,
        "line_no",
        integer("Year").alias("year"),
        integer("Month").alias("month"),
        *[cols[c].alias(c) for c in FLIGHT_COLUMNS],
    )


def flight_rows(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Typed flights from the lines of CSV files; lines shorter than their header are left out."""
    bound = bind_fields(lines, file_keys)
    return typed_from_bound(bound.where(~is_short(bound)), file_keys)


def landed_name(path: str) -> Column:
    """A file's name below its landing folder: the year's folder, if there is one, and the file."""
    return F.regexp_extract(path, r"(?:[0-9]{4}/)?[^/]+$", 0)


RANGED_LINES = "source_file string, range_start long, range_length long, range_line long, line string"


def ranged_lines(files: DataFrame) -> DataFrame:
    """Lines of a batch or streaming text source, numbered from 1 within the byte range that their task read.

    A large file is read by several tasks. A line belongs to the range it starts in.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, 0
        for batch in batches:
            names, starts = batch.column(0), batch.column(1)
            new = pc.or_(pc.not_equal(names[1:], names[:-1]), pc.not_equal(starts[1:], starts[:-1])).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(new) + 1), batch.num_rows]
            numbers = []
            for start, end in zip(bounds, bounds[1:]):
                place = names[start].as_py(), starts[start].as_py()
                seen = seen if place == current else 0
                current = place
                numbers.append(np.arange(seen + 1, seen + 1 + end - start))
                seen += end - start
            columns = [*batch.columns[:3], pa.array(np.concatenate(numbers), pa.int64()), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["source_file", "range_start", "range_length", "range_line", "line"])

    span = [F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_block_length").alias("length")]
    return files.select(landed_name("_metadata.file_path").alias("name"), *span, "value").mapInArrow(number, RANGED_LINES)


def numbered(lines: DataFrame) -> DataFrame:
    """``ranged_lines`` of whole files as ``(source_file, line_no, line)``; other lines stay as they are.

    A line's number is its place in its range plus the lines of the earlier ranges of the file. Only those counts,
    one per range, travel between tasks.
    """
    if "range_start" not in lines.columns:
        return lines
    span = ["source_file", "range_start", "range_length"]
    earlier = Window.partitionBy("source_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*span).agg(F.max("range_line").alias("_n"))
    offsets = counts.select(*span, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    resplit = F.raise_error(F.lit("files were cut differently while they were read; set spark.sql.files.minPartitionNum")).cast("long")
    return lines.join(offsets, span, "left").select(
        "source_file", (F.coalesce("_before", resplit) + F.col("range_line")).alias("line_no"), "line"
    )


def read_csv_files(spark: SparkSession, location: str, year: int | None = None) -> DataFrame:
    """Numbered lines ``(source_file, line_no, line)`` of every CSV file under ``location``.

    With ``year`` only files whose name holds that year are listed, so other years are never read. Files larger
    than ``spark.sql.files.maxPartitionBytes`` are read by several tasks.
    """
    pattern = f"*{year}*.csv" if year is not None else "*.csv"
    files = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup="true", lineSep="\n").text(location)
    return numbered(ranged_lines(files))
