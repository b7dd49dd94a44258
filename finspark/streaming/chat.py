"""Chat-event jobs as Structured Streaming queries.

The source is a folder of landed event files read with the declared
schema.  Redelivered envelopes are identical rows with the same ``seq`` and
event time.  Every query keeps its progress and state in a checkpoint folder,
so a stopped query restarts where it left off, and replaying a micro-batch
rewrites the same output.

Files may land in any order and at any age.  Each query stores the few envelopes
it needs, keyed by ``seq``, and leaves out those already stored; nothing else
is kept between micro-batches.  Results that depend on order are derived from
the stored rows: session status when read, dice rounds anew for every group
that gets new events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.operators.tables import append_batch, append_unseen, read_batches, read_changelog
from finspark.plans import chat as C
from finspark.sources.tables import CHAT_EVENTS

def event_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHAT_EVENTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_to_end(writer, checkpoint: str):
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- ingest

def ingest_messages(events: DataFrame, out_path: str, checkpoint: str):
    """Flattened messages appended to a Parquet table, each envelope once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_unseen(C.flatten_messages(C.unique_envelopes(batch)), out_path, batch_id, "seq", "event_time")

    return run_to_end(events.where(F.col("type") == 202).writeStream.foreachBatch(write), checkpoint)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message table that ``ingest_messages`` writes."""
    schema = C.flatten_messages(spark.createDataFrame([], CHAT_EVENTS)).schema
    return read_batches(spark, path, schema).drop("batch")


def chat_event_ingest_stream(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             checkpoint: str | None = None, file_glob: str = "chat_events.parquet") -> DataFrame:
    """Continuously ingest landed events into the flat message table."""
    from finspark.session import work_dir

    base = work_dir(spark, "chat_ingest")
    out_path = out_path or os.path.join(base, "messages")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    ingest_messages(event_stream(spark, data_dir, file_glob), out_path, checkpoint)
    return read_messages(spark, out_path)


# ---------------------------------------------------------------- nicknames of speakers

SNAPSHOT_SCHEMA = T.StructType([f for f in CHAT_EVENTS.fields if f.name in ("seq", "type", "member_details")])


def member_nicknames_query(events: DataFrame, table: str, checkpoint: str):
    """Store messages once, and the member lists that groups report.

    Members may be renamed after they spoke, so ``read_nicknames`` looks names
    up in the latest lists instead of writing them beside the messages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sent = C.flatten_messages(C.unique_envelopes(batch.where("type = 202")))
        append_unseen(sent, os.path.join(table, "messages"), batch_id, "seq", "event_time")
        append_batch(batch.where("type = 203").select(*SNAPSHOT_SCHEMA.fieldNames()), os.path.join(table, "rosters"), batch_id)

    return run_to_end(events.where("type in (202, 203)").writeStream.foreachBatch(write), checkpoint)


def read_nicknames(spark: SparkSession, table: str) -> DataFrame:
    return C.with_nicknames(read_messages(spark, os.path.join(table, "messages")),
                            read_batches(spark, os.path.join(table, "rosters"), SNAPSHOT_SCHEMA).drop("batch"))


def member_nicknames_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                            checkpoint: str | None = None, file_glob: str = "chat_events.parquet") -> DataFrame:
    """Speakers of group messages with their latest nickname, kept up to date over the event stream."""
    from finspark.session import work_dir

    base = work_dir(spark, "member_nicknames")
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    member_nicknames_query(event_stream(spark, data_dir, file_glob), table, checkpoint)
    return read_nicknames(spark, table)


# ---------------------------------------------------------------- latest state per key

SESSION_EVENT_SCHEMA = T.StructType([f for f in CHAT_EVENTS.fields if f.name in ("seq", "event_time", "type", "pid", "port")])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("type", T.IntegerType()), T.StructField("code", T.IntegerType()),
    T.StructField("message", T.StringType()), T.StructField("port", T.IntegerType())])


def session_status_query(events: DataFrame, table: str, checkpoint: str):
    """Store each session envelope once; ``read_sessions`` derives the state of each port."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_unseen(C.unique_envelopes(batch), table, batch_id, "seq", "event_time")

    rows = events.where(F.col("type").isin(*C.SESSION_TYPES)).select(*SESSION_EVENT_SCHEMA.fieldNames())
    return run_to_end(rows.writeStream.foreachBatch(write), checkpoint)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    stored = read_batches(spark, table, SESSION_EVENT_SCHEMA)
    return stored.groupBy("port").agg(*C.session_aggregates(stored))


def session_status_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                          checkpoint: str | None = None, file_glob: str = "chat_events.parquet") -> DataFrame:
    """Session status per port kept up to date over the event stream."""
    from finspark.session import work_dir

    base = work_dir(spark, "session_status")
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    session_status_query(event_stream(spark, data_dir, file_glob), table, checkpoint)
    return read_sessions(spark, table)


def latest_responses_query(events: DataFrame, table: str, checkpoint: str):
    """Write each micro-batch's latest response per id; ``read_responses`` picks the latest of all."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(C.latest_per_id(batch), table, batch_id)

    return run_to_end(events.where(C.response_filter()).writeStream.foreachBatch(write), checkpoint)


def read_responses(spark: SparkSession, table: str) -> DataFrame:
    return read_changelog(spark, table, ["id"], RESPONSE_SCHEMA, order="seq")


def latest_responses_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                            checkpoint: str | None = None, file_glob: str = "chat_events.parquet") -> DataFrame:
    """Latest response per request id kept up to date over the stream."""
    from finspark.session import work_dir

    base = work_dir(spark, "latest_responses")
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    latest_responses_query(event_stream(spark, data_dir, file_glob), table, checkpoint)
    return read_responses(spark, table)


# ---------------------------------------------------------------- dice rounds per group

GAME_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("msg_index", T.IntegerType()), T.StructField("member", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("player", T.StringType()), T.StructField("value", T.IntegerType())])

SETTLE_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("round_no", T.IntegerType()),
    T.StructField("settle_seq", T.LongType()), T.StructField("player", T.StringType()),
    T.StructField("value", T.IntegerType()), T.StructField("role", T.StringType())])


def dice_rounds_query(events: DataFrame, table: str, checkpoint: str):
    """Store game events and settle every group that gets new ones again.

    A late roll or start command can change rounds that were settled before, so
    a micro-batch writes all settlements of the groups it touches, in place of
    their earlier ones.  Other groups are neither read nor written."""
    spark, played, settled = events.sparkSession, os.path.join(table, "events"), os.path.join(table, "settlements")

    def settle(batch: DataFrame, batch_id: int) -> None:
        messages = C.flatten_messages(C.unique_envelopes(batch))
        times = messages.select("seq", "event_time").distinct()
        game = C.game_events(messages).join(times, "seq").select(*GAME_SCHEMA.fieldNames())
        append_unseen(game, played, batch_id, "seq", "event_time")
        stored = read_batches(spark, played, GAME_SCHEMA)
        touched = stored.where(F.col("batch") == batch_id).select("group_id").distinct()
        rounds = C.settle_rounds(stored.join(touched, "group_id", "left_semi").drop("batch", "event_time"))
        # A group without settlements leaves one empty row, which replaces what it had.
        append_batch(touched.join(rounds, "group_id", "left").select(*SETTLE_SCHEMA.fieldNames()), settled, batch_id)

    return run_to_end(events.where(F.col("type") == 202).writeStream.foreachBatch(settle), checkpoint)


def read_dice_rounds(spark: SparkSession, table: str) -> DataFrame:
    """The settlements that the latest micro-batch of each group wrote."""
    rows = read_batches(spark, os.path.join(table, "settlements"), SETTLE_SCHEMA)
    latest = rows.groupBy("group_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["group_id", "batch"]).where(F.col("settle_seq").isNotNull()).select(*SETTLE_SCHEMA.fieldNames())


def dice_rounds_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                       checkpoint: str | None = None, file_glob: str = "chat_events.parquet") -> DataFrame:
    """Dice-game settlements kept up to date over the event stream."""
    from finspark.session import work_dir

    base = work_dir(spark, "dice_rounds")
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    dice_rounds_query(event_stream(spark, data_dir, file_glob), table, checkpoint)
    return read_dice_rounds(spark, table)
