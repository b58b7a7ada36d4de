"""Files that land in pieces are loaded once, whatever the order of their lines and however often the stream restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.sources import csv_text
from tarmac.streaming import jobs, landing
from tarmac.streaming.sources import landed_csv_files, landed_files

REPLAY = {"availableNow": True}


def test_ledger_does_not_depend_on_how_lines_arrive(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/csv_lines.parquet").withColumnRenamed("file_name", "source_file")
    only_header = lines.where("line_no = 1").limit(1).withColumn("source_file", F.lit("2008/ontime_2008_04_999.csv"))
    lines = lines.union(only_header).checkpoint()
    n = lines.groupBy("source_file").count().count()
    # Headers last, and every file spread over all pieces.
    pieces = [lines.where(F.col("line_no") % 3 == 2), lines.where("line_no > 1 and line_no % 3 <> 2"), lines.where("line_no = 1")]
    found = {}
    for name, parts, restarts in (("whole", [lines], False), ("pieces", pieces, False), ("restarts", pieces, True)):
        out, stream = str(tmp_path / name), lambda: landed_files(spark, f"{tmp_path}/{name}-in", lines.schema)
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}-in")
            if restarts:
                jobs.run_to_end(landing.start_load_files(stream(), out, f"{out}/ck", REPLAY))
        jobs.run_to_end(landing.start_load_files(stream(), out, f"{out}/ck", REPLAY))
        flights = jobs.read_batches(spark, f"{out}/flights", landing.FLIGHTS, "parquet")
        short = jobs.read_batches(spark, f"{out}/quarantine", landing.LINES, "parquet")
        found[name] = [sorted(map(repr, df.collect())) for df in (landing.read_ledger(spark, out), flights, short)]
    assert found["whole"] == found["pieces"] == found["restarts"]
    assert len(found["whole"][0]) == n
    want = csv_text.flight_rows(lines, ["source_file"]).select(*[c.split()[0] for c in landing.FLIGHTS.split(", ")])
    assert found["whole"][1] == sorted(map(repr, want.collect())) != []


def test_csv_files_land_whole(spark, tmp_path):
    header = ",".join(csv_text.RAW_FIELDS)
    os.makedirs(tmp_path / "in" / "2008")
    for month, rows in ((1, ["2008,1,5,6,AA,1,X,,Y,,900,1,2,0", "2008,1"]), (2, [])):
        (tmp_path / "in" / "2008" / f"ontime_2008_0{month}_000.csv").write_text("\n".join([header, *rows]) + "\n")
    out = str(tmp_path / "out")
    for _ in range(2):
        jobs.run_to_end(landing.start_load_files(landed_csv_files(spark, str(tmp_path / "in")), out, f"{out}/ck", REPLAY))
    ledger = {r.source_file[-10:-4]: tuple(r)[1:5] for r in landing.read_ledger(spark, out).collect()}
    assert ledger == {"01_000": (2, 1, 1, 1), "02_000": (0, 0, 0, 0)}
