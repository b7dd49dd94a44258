import os
import tempfile

import pytest
from pyspark.sql import functions as F

from finspark.plans import chat as C
from finspark.sources.tables import CHAT_EVENTS
from finspark.streaming import chat as S
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("job, sql, key", [
    (C.event_kinds, C.EVENT_KINDS_SQL, [0]),
    (C.session_status, C.SESSION_STATUS_SQL, [0]),
    (C.client_sessions, C.CLIENT_SESSIONS_SQL, [0, 1]),
    (C.latest_responses, C.LATEST_RESPONSES_SQL, [0]),
    (C.account_profiles, C.ACCOUNT_PROFILES_SQL, [0]),
    (C.membership_changes, C.MEMBERSHIP_CHANGES_SQL, [0, 1, 2]),
    (C.chat_messages_flat, C.CHAT_MESSAGES_FLAT_SQL, [0, 1]),
    (C.keyword_routes, C.KEYWORD_ROUTES_SQL, [0, 1]),
    (C.contact_list, C.CONTACT_LIST_SQL, [0, 1]),
    (C.group_roster, C.GROUP_ROSTER_SQL, [0, 1]),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), duck(d, sql), key)


def _group_messages(spark, messages):
    """Made-up group chat: (seq, sender, content, type) rows in one group."""
    rows = [(seq, None, 202, 1, 1, None, 1, None,
             [("g1@chatroom", "me", mtype, content, 0, None, None, None, None)], None, None, None, None, None)
            for seq, content, mtype in messages]
    df = spark.createDataFrame(rows, CHAT_EVENTS)
    return df.withColumn("event_time", F.current_timestamp())


def _roll(player, raw):
    return f'{player}:\n<msg><emoji fromusername="{player}"/><gameext type="2" content="{raw}"/></msg>'


def test_golden_round(spark):
    msgs = [(1, "adm:\n真心话大冒险", 1), (2, "x:\n开始", 1), (3, "adm:\n开始", 1),
            (4, _roll("a", 9), 47), (5, _roll("b", 4), 47), (6, _roll("a", 5), 47), (7, _roll("c", 9), 47),
            (8, _roll("d", 4), 47), (9, "adm:\n结算", 1)]
    events = _group_messages(spark, msgs)
    got = sorted(rows_of(C.settle_rounds(C.game_events(C.flatten_messages(events)), cut_lineage=False)
                         .select("player", "value", "role", "round_no")))
    assert got == [("a", 6, "highest", 1), ("b", 1, "lowest", 1), ("c", 6, "highest", 1), ("d", 1, "lowest", 1)]


def test_all_equal_values_have_no_lowest(spark):
    msgs = [(1, "adm:\n真心话大冒险", 1), (2, _roll("a", 5), 47), (3, _roll("b", 5), 47), (4, "adm:\n结算", 1)]
    got = rows_of(C.settle_rounds(C.game_events(C.flatten_messages(_group_messages(spark, msgs))), cut_lineage=False)
                  .select("player", "role"))
    assert sorted(got) == [("a", "highest"), ("b", "highest")]


def test_split_group_sender(spark):
    from finspark.functions.columns import split_group_sender
    df = spark.createDataFrame([("g@chatroom", "m1:\nhi:\nthere"), ("g@chatroom", "no sep"), ("u1", "a:\nb"),
                                ("g@chatroom", None), ("u1", None)], "s string, c string")
    member, body = split_group_sender("s", "c")
    got = [tuple(r) for r in df.select(member, body).collect()]
    assert got == [("m1", "hi:\nthere"), ("no sep", "no sep"), ("", "a:\nb"), (None, None), ("", None)]


def _landed_in_parts(spark, sf, parts=3):
    """The event table re-landed as several files (with a redelivery split
    across files) so a stream sees several micro-batches."""
    folder = tempfile.mkdtemp(prefix="landed-")
    events = spark.read.schema(CHAT_EVENTS).parquet(os.path.join(sf, "chat_events.parquet"))
    lo, hi = events.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = events.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        if i == parts - 1:
            part = part.unionByName(events.where(F.col("seq") == lo))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _files(folder):
    return sorted(os.path.join(root, f) for root, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


def test_streams_equal_batch_across_batches_and_restart(spark, sf):
    folder = _landed_in_parts(spark, sf)
    staged = tempfile.mkdtemp(prefix="stream-src-")
    files = _files(folder)
    work = tempfile.mkdtemp(prefix="stream-work-")
    outs = {n: os.path.join(work, n) for n in ("msgs", "sess", "resp", "dice", "names")}
    ckpt = {n: os.path.join(work, "ckpt-" + n) for n in outs}

    def run_all():
        ev = lambda: S.event_stream(spark, staged, "*.parquet", max_files_per_trigger=1)
        S.ingest_messages(ev(), outs["msgs"], ckpt["msgs"])
        S.session_status_query(ev(), outs["sess"], ckpt["sess"])
        S.latest_responses_query(ev(), outs["resp"], ckpt["resp"])
        S.dice_rounds_query(ev(), outs["dice"], ckpt["dice"])
        S.member_nicknames_query(ev(), outs["names"], ckpt["names"])

    for i, f in enumerate(files):
        os.link(f, os.path.join(staged, f"{i:03d}.parquet"))
        if i in (0, len(files) - 1):
            run_all()  # stop after the first file, restart from the checkpoints at the end
    assert_same_rows(S.read_messages(spark, outs["msgs"]), C.chat_messages_flat(spark, sf).collect(), [0, 1])
    assert_same_rows(S.read_nicknames(spark, outs["names"]), C.member_nicknames(spark, sf).collect(), [0, 1])
    assert_same_rows(S.read_sessions(spark, outs["sess"]), C.session_status(spark, sf).collect(), [0])
    assert_same_rows(S.read_responses(spark, outs["resp"]), C.latest_responses(spark, sf).collect(), [0])
    assert_same_rows(S.read_dice_rounds(spark, outs["dice"]), C.dice_rounds(spark, sf).collect(), [0, 2, 3])


def test_old_files_that_land_last_are_complete(spark, sf):
    staged, work = tempfile.mkdtemp(prefix="stream-late-"), tempfile.mkdtemp(prefix="stream-work-")
    for i, f in enumerate(reversed(_files(_landed_in_parts(spark, sf)))):
        os.link(f, os.path.join(staged, f"{i:03d}.parquet"))
        S.ingest_messages(S.event_stream(spark, staged), f"{work}/msgs", f"{work}/msgs-progress")
        S.latest_responses_query(S.event_stream(spark, staged), f"{work}/resp", f"{work}/resp-progress")
        S.session_status_query(S.event_stream(spark, staged), f"{work}/sess", f"{work}/sess-progress")
        S.dice_rounds_query(S.event_stream(spark, staged), f"{work}/dice", f"{work}/dice-progress")
    assert_same_rows(S.read_sessions(spark, f"{work}/sess"), C.session_status(spark, sf).collect(), [0])
    settled = C.dice_rounds(spark, sf).collect()
    assert settled
    assert_same_rows(S.read_dice_rounds(spark, f"{work}/dice"), settled, [0, 2, 3])
    assert_same_rows(S.read_messages(spark, f"{work}/msgs"), C.chat_messages_flat(spark, sf).collect(), [0, 1])
    assert_same_rows(S.read_responses(spark, f"{work}/resp"), C.latest_responses(spark, sf).collect(), [0])


def test_message_documents_parse_back(spark, sf):
    import json
    docs = C.message_batches_json(spark, sf)
    flat = C.chat_messages_flat(spark, sf)
    assert docs.count() >= flat.select("seq").distinct().count()
    sample = docs.orderBy("seq").first()
    parsed = json.loads(sample["doc"])
    assert parsed["port"] == sample["port"] and isinstance(parsed["messages"], list)
    raw = [r for r in flat.where(F.col("seq") == sample["seq"]).orderBy("msg_index").collect()]
    assert [m["wxidFrom"] for m in parsed["messages"]] == [r["sender"] for r in raw]
