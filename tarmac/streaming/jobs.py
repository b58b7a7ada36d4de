"""Structured Streaming jobs: clean record feeds, running rankings and stored tables kept current.

Every job takes a streaming DataFrame (landed files, a replayed table or a topic), an output folder and
a checkpoint folder, and returns the started ``StreamingQuery``. Stateful jobs keep their running sums and best
legs in Spark's checkpointed state store and nowhere else, so a restart resumes with the same state and offsets.
Sinks inside ``foreachBatch`` write absolute values into batch-addressed folders or touched partitions only, so a
replayed micro-batch leaves the same output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.functions.parse import finite_double, not_cancelled
from tarmac.operators.delays import flown
from tarmac.operators.itineraries import LEG_FIELDS, trip_legs
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.ranking import top_k, top_k_per_group
from tarmac.sources import csv_text
from tarmac.sources.feed import ALL_TOPIC, FILTERED_TOPIC, decode_records, quarantined
from tarmac.sources.ontime import in_year_files
from tarmac.streaming import store

# The trigger of the live flight streams; replays pass {"availableNow": True} to drain and stop.
LIVE_TRIGGER = {"processingTime": "3 seconds"}
FEED_SCHEMA = "source_file STRING, line_no BIGINT, value STRING"


def _start(df: DataFrame, handler: Callable, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def batch_folder(out: str, batch_id: int) -> str:
    """The folder a micro-batch writes to; a replay of the batch overwrites the same folder."""
    return f"{out}/batch-{batch_id:09d}"


# ---------------------------------------------------------------- clean record feeds


def feed_records(lines: DataFrame, with_cancelled: bool = False) -> DataFrame:
    """Pipe records ``(source_file, line_no, value)`` from CSV lines ``(source_file, line_no, line)``.

    Fields are bound by header name; header, empty and short lines emit nothing. Without
    ``with_cancelled`` only lines whose Cancelled field is a finite 0 emit an eleven-field record; with
    it every line emits twelve fields, the flag as written. Delays are kept as written when they are
    finite numbers and left empty otherwise.
    """
    bound = csv_text.bind_fields(csv_text.numbered(lines), ["source_file"])
    bound = bound.where(~csv_text.is_short(bound))
    if not with_cancelled:
        bound = bound.where(not_cancelled("Cancelled"))

    def text(n: str) -> Column:
        return F.trim(F.col(n))

    def number(n: str) -> Column:
        return F.when(finite_double(n).isNotNull(), F.trim(F.col(n)))

    fields = [text(n) for n in ("Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime")]
    fields += [number("DepDelay"), number("ArrDelay")]
    if with_cancelled:
        fields.append(text("Cancelled"))
    return bound.select("source_file", "line_no", F.array_join(F.array(*fields), "|", "").alias("value"))


def start_clean_feed(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    with_cancelled: bool = False,
    year: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the record feed of each landed file to the text folder ``out`` (JSON lines).

    A file arrives whole in one micro-batch, so its header is bound together with its lines. With
    ``year`` only files whose name holds that year are read.
    """
    if year is not None:
        lines = in_year_files(lines, year)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed_records(batch, with_cancelled).write.mode("overwrite").json(batch_folder(out, batch_id))

    return _start(lines, handle, checkpoint, trigger)


def read_batches(spark, out: str, schema: str, fmt: str = "json") -> DataFrame:
    """Everything the batch folders of ``out`` hold, in format ``fmt``."""
    if not store.path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{out}/batch-*")


def start_publish(
    lines: DataFrame, publisher, checkpoint: str, with_cancelled: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the record feed of each landed file, one message per record, through ``publisher``
    (see ``tarmac.sinks.topics``); messages leave from the executors."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(feed_records(batch, with_cancelled).select("value"), batch_id)

    return _start(lines, handle, checkpoint, trigger)


# ---------------------------------------------------------------- message topics


def start_ingest_messages(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode every message into ``out/flights`` and set undecodable ones aside in ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decode_records(batch).write.mode("overwrite").parquet(batch_folder(f"{out}/flights", batch_id))
        quarantined(batch).write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))

    return _start(messages, handle, checkpoint, trigger)


def airport_counts(messages: DataFrame) -> DataFrame:
    """Running departures plus arrivals per airport from the all-flights topic."""
    records = decode_records(messages.where(F.col("topic") == ALL_TOPIC), keep=())
    visits = records.select(F.explode(F.array("origin", "dest")).alias("airport")).where(F.col("airport").isNotNull())
    return visits.groupBy("airport").agg(F.count(F.lit(1)).alias("n_flights"))


def carrier_delay_sums(messages: DataFrame) -> DataFrame:
    """Running sum and count of arrival delay per carrier from the not-cancelled topic."""
    records = flown(decode_records(messages.where(F.col("topic") == FILTERED_TOPIC), keep=()))
    usable = records.where(F.col("arr_delay").isNotNull() & F.col("carrier").isNotNull())
    return usable.groupBy("carrier").agg(F.sum("arr_delay").alias("total_delay"), F.count(F.lit(1)).alias("n_flights"))


def start_top_airports(messages: DataFrame, out: str, checkpoint: str, k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``out`` equal to the running top ``k`` airports after every batch."""

    def handle(counts: DataFrame, batch_id: int) -> None:
        top = top_k(counts, [F.col("n_flights").desc(), F.col("airport").asc()], k)
        store.overwrite(top.select("airport", "n_flights", "rank"), out)

    return _start(airport_counts(messages), handle, checkpoint, trigger, mode="complete")


def start_top_carriers(messages: DataFrame, out: str, checkpoint: str, k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``out`` equal to the running ``k`` most punctual carriers."""

    def handle(sums: DataFrame, batch_id: int) -> None:
        stats = sums.withColumn("mean_delay", F.col("total_delay") / F.col("n_flights"))
        top = top_k(stats, [F.col("mean_delay").asc(), F.col("carrier").asc()], k)
        store.overwrite(top.select("carrier", "total_delay", "n_flights", "mean_delay", "rank"), out)

    return _start(carrier_delay_sums(messages), handle, checkpoint, trigger, mode="complete")


def watched(rows: DataFrame, watchlist: DataFrame | None, *keys: str) -> DataFrame:
    """The rows whose ``keys`` are on the watchlist; all rows without one."""
    if watchlist is None:
        return rows
    return rows.join(broadcast_if_small(watchlist.select(*keys).distinct()), list(keys), "left_semi")


def member_delay_sums(messages: DataFrame, members: Sequence[str], watchlist: DataFrame | None = None) -> DataFrame:
    """Running sum and count of departure delay per (origin, board, member) over not-cancelled records.

    There is a board for each column named in ``members``. With a watchlist only its origins are kept, before
    anything is summed or stored."""
    records = flown(decode_records(messages.where(F.col("topic") == FILTERED_TOPIC), keep=()))
    usable = watched(records.where(F.col("dep_delay").isNotNull() & F.col("origin").isNotNull()), watchlist, "origin")
    boards = F.array(*[F.struct(F.lit(m).alias("board"), F.col(m).alias("member")) for m in members])
    each = usable.select("origin", "dep_delay", F.inline(boards)).where(F.col("member").isNotNull())
    return each.groupBy("origin", "board", "member").agg(F.sum("dep_delay").alias("total_delay"), F.count(F.lit(1)).alias("n_flights"))


BOARD_SCHEMA = "origin STRING, board STRING, member STRING, mean_delay DOUBLE, rank BIGINT"


def start_leaderboard(
    messages: DataFrame,
    members: str | Sequence[str],
    out: str,
    checkpoint: str,
    k: int = 10,
    trigger: dict | None = None,
    watchlist: DataFrame | None = None,
) -> StreamingQuery:
    """Keep a per-origin top ``k`` by mean departure delay at ``out``, one board for each of ``members``, for all
    origins or those in the ``origin`` column of ``watchlist``.

    State holds every member's sum and count, at most one per pair of airports however long the stream runs. Each
    batch ranks them anew and replaces the partitions of the origins whose boards changed, so members that fell
    out are gone even when they got no new record.
    """
    boards = [members] if isinstance(members, str) else list(members)

    def handle(sums: DataFrame, batch_id: int) -> None:
        means = sums.withColumn("mean_delay", F.col("total_delay") / F.col("n_flights"))
        board = top_k_per_group(means, ["origin", "board"], [F.col("mean_delay").asc(), F.col("member").asc()], k)
        store.replace_changed(board.select("origin", "board", "member", "mean_delay", "rank"), out, "origin")

    return _start(member_delay_sums(messages, boards, watchlist), handle, checkpoint, trigger, mode="complete")


def read_boards(spark, out: str) -> DataFrame:
    """All leaderboards a ``start_leaderboard`` stream maintains at ``out``."""
    return store.read_table(spark, out, BOARD_SCHEMA)


def read_board(spark, out: str, member: str) -> DataFrame:
    """The leaderboard of ``member`` that a ``start_leaderboard`` stream maintains at ``out``."""
    board = read_boards(spark, out).where(F.col("board") == member)
    return board.select("origin", F.col("member").alias(member), "mean_delay", "rank")


def route_delay_sums(messages: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Running sum and count of arrival delay per directed route; a watchlist is applied first."""
    records = flown(decode_records(messages.where(F.col("topic") == FILTERED_TOPIC), keep=()))
    usable = records.where(F.col("arr_delay").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return watched(usable, watchlist, "origin", "dest").groupBy("origin", "dest").agg(F.sum("arr_delay").alias("total_delay"), F.count(F.lit(1)).alias("n_flights"))


ROUTE_MEANS_SCHEMA = "origin STRING, dest STRING, n_flights BIGINT, mean_delay DOUBLE"


def start_route_means(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    watchlist: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the mean arrival delay of every route at ``out``: each batch replaces the partitions of the origins that
    have a changed route and leaves the others alone."""

    def handle(sums: DataFrame, batch_id: int) -> None:
        means = (F.col("total_delay") / F.col("n_flights")).alias("mean_delay")
        store.replace_changed(sums.select("origin", "dest", "n_flights", means), out, "origin")

    return _start(route_delay_sums(messages, watchlist), handle, checkpoint, trigger, mode="complete")


def read_route_means(spark, out: str) -> DataFrame:
    """The route table a ``start_route_means`` stream maintains at ``out``."""
    return store.read_table(spark, out, ROUTE_MEANS_SCHEMA)


TRIP_SCHEMA = (
    "start_date DATE, origin STRING, via STRING, dest STRING, leg1_carrier STRING, leg1_flight_num STRING, "
    "leg1_crs_dep_time INT, leg1_arr_delay DOUBLE, leg2_carrier STRING, leg2_flight_num STRING, "
    "leg2_crs_dep_time INT, leg2_arr_delay DOUBLE, total_delay DOUBLE"
)
TRIP_KEY = ["start_date", "origin", "via", "dest"]
#: What makes one leg better than another of the same route, day and half-day, in this order.
LEG_ORDER = ["arr_delay", "crs_dep_time", "carrier", "flight_num"]
LEG_PLACE = ["role", "via", "origin", "dest"]
LEG_STATE = (
    "role ARRAY<STRING>, via ARRAY<STRING>, origin ARRAY<STRING>, dest ARRAY<STRING>, "
    "arr_delay ARRAY<DOUBLE>, crs_dep_time ARRAY<INT>, carrier ARRAY<STRING>, flight_num ARRAY<STRING>"
)
#: State is kept per start date and group of hubs: a state per hub would be too small to be worth its overhead.
HUB_GROUPS = 16
#: About how many trips a task makes at once. A hub has far more trips than legs.
TRIPS_AT_ONCE = 20_000


def improved_trips(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The trips of one start date and group of hubs that new legs make possible or better.

    ``state`` keeps the best leg per route and role. Only legs that are new or better than the stored ones are
    joined with the other side, and only so many at once as make about ``TRIPS_AT_ONCE`` trips.
    """
    columns = [*LEG_PLACE, *LEG_ORDER]
    legs = pd.DataFrame(dict(zip(columns, state.get, strict=True)) if state.exists else {c: [] for c in columns}).assign(fresh=False)
    for batch in batches:
        legs = pd.concat([legs, batch[columns].assign(fresh=True)]) if len(legs) else batch[columns].assign(fresh=True)
        legs = legs.sort_values([*LEG_ORDER, "fresh"], na_position="first").drop_duplicates(LEG_PLACE)
    plain = legs.astype(object).where(legs.notna(), None)
    state.update(tuple(plain[c].tolist() for c in columns))

    first = plain[legs["role"] == "first"].drop(columns=["role", "dest"]).rename(columns={c: f"leg1_{c}" for c in LEG_FIELDS})
    second = plain[legs["role"] == "second"].drop(columns=["role", "origin"]).rename(columns={c: f"leg2_{c}" for c in LEG_FIELDS})
    new, old = first["fresh"].astype(bool), ~first["fresh"].astype(bool)
    for a, b in ((first[new], second), (first[old], second[second["fresh"].astype(bool)])):
        a, b = (side.drop(columns="fresh").sort_values("via") for side in (a, b))
        made = a["via"].map(b["via"].value_counts()).fillna(0)
        a, made = a[made > 0], made[made > 0]
        for _, some in a.groupby((made.cumsum() // TRIPS_AT_ONCE).to_numpy()):
            trips = some.merge(b, on="via")
            trips["start_date"] = key[0]
            trips["total_delay"] = trips["leg1_arr_delay"] + trips["leg2_arr_delay"]
            yield trips[[field.split()[0] for field in TRIP_SCHEMA.split(", ")]]


def start_best_itineraries(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    watchlist: DataFrame | None = None,
) -> StreamingQuery:
    """Keep the best trip per (start_date, X, Y, Z) at ``out`` as legs stream in.

    A watchlist of trips has the columns ``origin``, ``via`` and ``dest``, and ``start_date`` if only given
    days are wanted.

    State is the best leg per route, day and half-day, so legs that arrived in different batches still pair. Spark's
    file sink appends each new or improved trip once. Legs only improve, so ``read_itineraries`` takes the best row
    of a trip.
    """
    legs = trip_legs(decode_records(messages.where(F.col("topic") == FILTERED_TOPIC), keep=())).where(F.col("via").isNotNull())
    trip_keys = [c for c in TRIP_KEY if watchlist is not None and c in watchlist.columns]
    if watchlist is not None:
        days = [c for c in trip_keys if c == "start_date"]
        first = watchlist.select(*days, F.lit("first").alias("role"), "origin", F.col("via").alias("dest"))
        second = watchlist.select(*days, F.lit("second").alias("role"), F.col("via").alias("origin"), "dest")
        legs = watched(legs, first.unionByName(second), *days, "role", "origin", "dest")
    hubs = F.pmod(F.xxhash64("via"), F.lit(HUB_GROUPS))
    trips = legs.withColumn("hubs", hubs).groupBy("start_date", "hubs").applyInPandasWithState(
        improved_trips, TRIP_SCHEMA, LEG_STATE, "append", GroupStateTimeout.NoTimeout
    )
    sink = watched(trips, watchlist, *trip_keys).writeStream.format("parquet").outputMode("append")
    return sink.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start(out)


def read_itineraries(spark, out: str) -> DataFrame:
    """The trip table a ``start_best_itineraries`` stream maintains at ``out``."""
    trips = store.read_table(spark, out, TRIP_SCHEMA)
    legs = [F.struct(*[F.col(f"leg{n}_{c}") for c in LEG_ORDER]).alias(f"leg{n}") for n in (1, 2)]
    best = trips.groupBy(*TRIP_KEY).agg(F.min(F.struct(*legs)).alias("best")).select(*TRIP_KEY, "best.leg1.*", "best.leg2.*")
    return best.withColumn("total_delay", F.col("leg1_arr_delay") + F.col("leg2_arr_delay")).select(*trips.columns)


# ---------------------------------------------------------------- event-time batches


def start_word_count(
    messages: DataFrame, out: str, checkpoint: str, seconds: int = 2, trigger: dict | None = None
) -> StreamingQuery:
    """Token counts per ``seconds``-long interval of ``produced_at``, kept at ``out``.

    Every micro-batch appends its own counts, whatever intervals its messages belong to; ``read_word_counts``
    adds them up. So messages may arrive in any order and however late, and the stream holds no state.
    """
    from tarmac.streaming.batches import word_counts

    def handle(batch: DataFrame, batch_id: int) -> None:
        word_counts(batch, seconds).write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return _start(messages, handle, checkpoint, trigger)


def read_word_counts(spark, out: str) -> DataFrame:
    """The counts that a ``start_word_count`` stream has written to ``out``, per interval and word."""
    parts = spark.read.schema("batch_start TIMESTAMP, word STRING, n BIGINT").option("recursiveFileLookup", "true").parquet(out)
    return parts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))


def start_microbatch_connections(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the connections whose two legs arrive in the same micro-batch (no state across batches)."""
    from tarmac.streaming.batches import connections_within

    def handle(batch: DataFrame, batch_id: int) -> None:
        legs = decode_records(batch.where(F.col("topic") == FILTERED_TOPIC)).withColumn("batch_start", F.lit(batch_id).cast("bigint"))
        connections_within(legs, "batch_start").write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return _start(messages, handle, checkpoint, trigger)


def start_sorted_batches(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's messages in byte order of their value, numbered 1, 2, ... per batch."""
    from tarmac.operators.ordering import running_totals

    def handle(batch: DataFrame, batch_id: int) -> None:
        values = batch.where(F.col("value").isNotNull()).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "value")
        ranked = running_totals(values, [F.col("value").asc()], group_by=["batch_id"], position="pos")
        ranked.select("batch_id", "pos", "value").write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return _start(messages, handle, checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a replay started with an ``availableNow`` trigger to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
