"""File sinks: text rankings, keyed tables laid out for lookups, partitioned flight tables.

Keyed tables are bucketed: a folder holds every key whose hash falls in it, or for tables keyed by date every key
of one calendar month, sorted by key inside the files. The number of hash buckets follows the number of keys, a few
keys each, up to ``MOST_BUCKETS``; it is part of the folder names, so a later job needs no other description of
the table. A lookup joins on the bucket of each wanted key, so dynamic partition pruning reads only those folders
and Parquet statistics narrow the row groups further. A merge rewrites only the folders that its keys fall in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.session import shared_root

HASHED = "bucket_of_"
KEYS_PER_BUCKET = 4
#: Beyond this many folders, listing them costs more than reading larger ones.
MOST_BUCKETS = 4096
#: The folders of tables keyed by date. A live stream touches recent months only.
MONTHLY = "month_bucket"


def bucket_of(cols: Sequence[str], layout: str) -> Column:
    """The folder of a key: the calendar month of its date for ``MONTHLY``, else a stable hash of its columns."""
    if layout == MONTHLY:
        return (F.year(cols[0]) * 100 + F.month(cols[0])).cast("int")
    return F.pmod(F.xxhash64(*cols), F.lit(int(layout.removeprefix(HASHED)))).cast("int")


def layout_for(rows: DataFrame, bucket_by: Sequence[str]) -> str:
    """Hash buckets for the keys in ``rows``, by their number."""
    keys = rows.select(*bucket_by).distinct().count()
    return f"{HASHED}{max(1, min(MOST_BUCKETS, -(-keys // KEYS_PER_BUCKET)))}"


def write_text_ranking(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> DataFrame:
    """Saves a ranking as CSV text with a header, in rank order across the part files, and returns the
    saved rows read back with the same schema."""
    df.orderBy(*order_by).write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


def _write_buckets(rows: DataFrame, path: str, layout: str, bucket_by: Sequence[str], sort_by: Sequence[str], mode: str) -> None:
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A hash bucket has one writer; a busy month is spread over several, each adding its own file.
    together = [layout] if layout != MONTHLY else [layout, *bucket_by]
    spread = rows.withColumn(layout, bucket_of(bucket_by, layout)).repartition(tasks, *together)
    writer = spread.sortWithinPartitions(layout, *bucket_by, *sort_by).write.mode("overwrite").partitionBy(layout)
    writer.option("partitionOverwriteMode", mode).parquet(path)


def write_keyed(
    df: DataFrame, path: str, bucket_by: Sequence[str], sort_by: Sequence[str] = (), layout: str | None = None
) -> DataFrame:
    """Saves a result unique by key, bucketed by ``bucket_by`` and sorted by key then ``sort_by``.

    Without a ``layout`` the number of keys decides it. A rerun replaces the table whole. Returns the saved table
    read back with the schema of ``df``.
    """
    rows = df
    if layout is None:
        shared_root(df.sparkSession)
        rows = df.checkpoint()
        layout = layout_for(rows, bucket_by)
    _write_buckets(rows, path, layout, bucket_by, sort_by, "static")
    return read_keyed(df, path)


def write_arranged(rows: DataFrame, path: str, layout: str) -> DataFrame:
    """Saves a keyed table whose rows have their bucket in the column ``layout`` and come ordered by it in every task.

    They are written where they are, neither sent nor sorted, which suits results much larger than what they are made
    from. Several tasks may add files to a bucket. Returns the saved table read back without ``layout``.
    """
    rows.write.mode("overwrite").partitionBy(layout).parquet(path)
    return read_keyed(rows.drop(layout), path)


def _stored(like: DataFrame, path: str) -> tuple[DataFrame, str | None]:
    """A saved table with its bucket column, and that column's name; None for a table without rows."""
    stored = like.sparkSession.read.schema(like.schema).parquet(path)
    return stored, next((c for c in stored.columns if c not in like.columns), None)


def read_keyed(like: DataFrame, path: str) -> DataFrame:
    """A saved keyed table with the column order and types of ``like``."""
    return _stored(like, path)[0].select(*like.columns)


def lookup_keyed(like: DataFrame, path: str, wanted: DataFrame, keys: Sequence[str], bucket_by: Sequence[str]) -> DataFrame:
    """Stored rows whose ``keys`` are in ``wanted``; a key that is not stored gives no row.

    ``bucket_by`` must be the key the table was bucketed by. The join on the bucket column lets dynamic partition
    pruning skip every bucket no request falls in.
    """
    stored, layout = _stored(like, path)
    if layout is None:
        return stored
    # Requests go to the stored rows, so that a large table is not sent between tasks for a few of its rows.
    requests = broadcast_if_small(wanted.select(*keys).distinct().withColumn(layout, bucket_of(bucket_by, layout)))
    return stored.join(requests, [layout, *keys], "left_semi").select(*like.columns)


def merge_keyed(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    bucket_by: Sequence[str],
    sort_by: Sequence[str] = (),
    replace_groups: bool = False,
) -> None:
    """Merges ``changes`` into the keyed table at ``path``, rewriting only the buckets they touch.

    With ``replace_groups`` every group (the ``bucket_by`` key) present in ``changes`` becomes exactly
    its changed rows and other groups stay; otherwise rows are inserted or replaced whole by ``keys``.
    The surviving rows of the touched buckets are read first and the merge is checkpointed to the
    shared checkpoint folder, which cuts the lineage to the files about to be replaced. A replay of the
    same changes leaves the same table.
    """
    shared_root(changes.sparkSession)
    new = changes.checkpoint()
    stored, layout = _stored(changes, path) if _exists(changes.sparkSession, path) else (new, None)
    if layout is None:
        _write_buckets(new, path, layout_for(new, bucket_by), bucket_by, sort_by, "dynamic")
        return
    touched = new.select(bucket_of(bucket_by, layout).alias(layout)).distinct()
    drop_by = list(bucket_by) if replace_groups else list(keys)
    old = stored.join(touched, layout, "left_semi").select(*changes.columns)
    merged = old.join(new.select(*drop_by).distinct(), drop_by, "left_anti").select(*changes.columns).unionByName(new)
    _write_buckets(merged.checkpoint(), path, layout, bucket_by, sort_by, "dynamic")


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], dynamic: bool = True) -> None:
    """Writes a large table into ``partition_by`` folders.

    No shuffle: each task sorts its own rows by the partition columns so it keeps one open file at a
    time, and ``spark.sql.files.maxRecordsPerFile`` bounds file sizes. With ``dynamic`` a rerun replaces
    exactly the partitions it writes.
    """
    writer = df.sortWithinPartitions(*partition_by).write.mode("overwrite").partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
