"""Analytics over an archive of decoded chat-client envelopes.

Envelopes can be delivered twice (identical rows with the same ``seq``).
Jobs whose result is a latest-by-``seq`` value (``max_by``) are immune to
copies and skip the de-duplication shuffle; jobs that count or explode
rows drop copies by ``seq`` first.  Order is always ``seq`` (arrival
order), never ``event_time``.  Per-key aggregates use map-side partial
aggregation, so a hot port or group is pre-aggregated in every task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.functions.columns import split_group_sender, utc_date
from finspark.operators.ranking import running_counts
from finspark.session import ensure_checkpoint_dir
from finspark.sources.tables import read_table

# Envelope type codes and their names.
ENVELOPE_TYPES = {
    100: "connect", 101: "heartbeat", 102: "disconnect", 200: "login", 201: "logout",
    202: "messages", 203: "member_details", 204: "member_event",
    400: "account", 401: "contact_list", 402: "contact_details", 403: "group_created",
}
# Message type codes and their kinds.
MESSAGE_KINDS = {1: "text", 3: "image", 37: "contact_request", 43: "video", 47: "emoji",
                 49: "xml", 10000: "system"}
# Envelope types that are not responses (session, heartbeat and chat events).
NON_RESPONSE_TYPES = [100, 101, 102, 200, 201, 202]
# Request types whose successful acknowledgements are not kept as responses.
ACK_TYPES = [301, 303, 304, 312, 313, 315, 318]

GROUP_SUFFIX = "@chatroom"
INVITE_TITLE = "邀请你加入群聊"
# Keyword reply rules, in order: (substring of the body, route).
KEYWORD_ROUTES = [("在吗", "away_notice"), ("图", "send_image")]
FALLBACK_ROUTE = "chatbot_reply"
# Dice-game command phrases.
GAME_TRIGGER = "真心话大冒险"
GAME_START = "开始"
GAME_SETTLE = "结算"


def chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_events")


def unique_envelopes(events: DataFrame) -> DataFrame:
    """One row per ``seq`` (redeliveries are identical copies)."""
    return events.dropDuplicates(["seq"])


def _lookup(mapping: dict, key: Column, default: str | None = None) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# ---------------------------------------------------------------- messages

def flatten_messages(envelopes: DataFrame, *more: Column) -> DataFrame:
    """One row per message ``m`` of each type-202 envelope (copies already
    dropped), with any ``more`` columns of it."""
    msgs = envelopes.where(F.col("type") == 202).select(
        "seq", "port", "event_time", F.posexplode("messages").alias("msg_index", "m"))
    member, body = split_group_sender(F.col("m.wxidFrom"), F.col("m.content"))
    ts = F.col("m.timestamp")
    return msgs.select(
        "seq", F.col("msg_index").cast("int").alias("msg_index"), "port", "event_time",
        F.col("m.wxidFrom").alias("sender"), F.col("m.wxidTo").alias("recipient"),
        F.col("m.type").alias("msg_type"), _lookup(MESSAGE_KINDS, F.col("m.type"), "other").alias("kind"),
        member.alias("member"), body.alias("body"),
        F.when(ts != 0, F.timestamp_seconds(ts)).alias("msg_time"),
        F.col("m.file").alias("file"), F.col("m.overview").alias("overview"),
        F.col("m.imageOverview.imageSize").alias("image_size"), *more)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    events = chat_events(spark, data_dir).where(F.col("type") == 202)
    return flatten_messages(unique_envelopes(events))


def chat_messages_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chat message with group sender and body split apart."""
    return messages(spark, data_dir)


def classify_envelopes(envelopes: DataFrame) -> DataFrame:
    t = F.col("type")
    name = F.when(t.between(300, 399), F.lit("response")).otherwise(_lookup(ENVELOPE_TYPES, t, "other"))
    return envelopes.select("seq", "port", "type", name.alias("type_name"),
                            (F.col("code") != 0).alias("success"),
                            F.coalesce(F.size("messages"), F.lit(0)).cast("int").alias("n_messages"))


def event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type name and success flag of every envelope."""
    events = chat_events(spark, data_dir).select("seq", "port", "type", "code", "messages")
    return classify_envelopes(unique_envelopes(events))


def route_by_keyword(msgs: DataFrame, rules=KEYWORD_ROUTES, fallback: str = FALLBACK_ROUTE) -> DataFrame:
    """Reply route of each direct text message: first matching keyword."""
    direct = msgs.where((F.col("kind") == "text") & ~F.col("sender").contains(GROUP_SUFFIX)
                        & F.col("body").isNotNull())
    route = None
    for word, name in rules:
        cond = F.col("body").contains(word)
        route = F.when(cond, F.lit(name)) if route is None else route.when(cond, F.lit(name))
    route = route.otherwise(F.lit(fallback))
    return direct.select("seq", "msg_index", "sender", route.alias("route"))


def keyword_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot's reply route for each direct text message (nothing is sent)."""
    return route_by_keyword(messages(spark, data_dir))


def xml_fields(body: Column, schema: str) -> Column:
    """Parse a message body as XML; ``_corrupt`` holds the text when it is
    unreadable.  Attributes are prefixed with ``_``."""
    return F.from_xml(body, f"{schema}, _corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})


def extract_invites(msgs: DataFrame, title: str = INVITE_TITLE) -> DataFrame:
    x = xml_fields(F.col("body"), "appmsg struct<type string, title string, url string>")
    parsed = msgs.where(F.col("kind") == "xml").select("seq", "msg_index", "sender", "member", x.alias("x"))
    return parsed.where(F.col("x._corrupt").isNull() & (F.col("x.appmsg.type") == "5")
                        & (F.col("x.appmsg.title") == title)) \
        .select("seq", "msg_index", "sender", "member", F.col("x.appmsg.url").alias("url"))


def group_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invitations received as XML app messages, with the join link."""
    return extract_invites(messages(spark, data_dir))


def extract_contact_requests(msgs: DataFrame) -> DataFrame:
    x = xml_fields(F.col("body"), "_encryptusername string, _ticket string")
    parsed = msgs.where(F.col("kind") == "contact_request").select("seq", "msg_index", "sender", x.alias("x"))
    return parsed.where(F.col("x").isNotNull() & F.col("x._corrupt").isNull()).select(
        "seq", "msg_index", "sender", F.col("x._encryptusername").alias("encryptusername"),
        F.col("x._ticket").alias("ticket"))


def contact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming contact requests with the attributes needed to accept them."""
    return extract_contact_requests(messages(spark, data_dir))


# ---------------------------------------------------------------- latest-state tables

def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile of each account (copies cannot change a max_by)."""
    ev = chat_events(spark, data_dir).where((F.col("type") == 400) & F.col("account").isNotNull())
    latest = F.max_by(F.struct("port", "account"), "seq")
    return (ev.groupBy(F.col("account.wxid").alias("wxid"))
            .agg(latest.alias("l"), F.max("seq").alias("last_seq"))
            .select("wxid", F.col("l.port").alias("port"), F.col("l.account.nickname").alias("nickname"),
                    F.col("l.account.sex").alias("sex"), F.col("l.account.city").alias("city"),
                    F.col("l.account.province").alias("province"), F.col("l.account.country").alias("country"),
                    "last_seq"))


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sighting of each contact per client port."""
    ev = chat_events(spark, data_dir).where(F.col("type").isin(401, 402))
    seen = ev.select("port", "seq", F.posexplode("contacts").alias("pos", "c"))
    latest = F.max_by(F.col("c"), F.struct("seq", "pos"))
    agg = seen.groupBy("port", F.col("c.wxid").alias("wxid")).agg(latest.alias("c"), F.max("seq").alias("last_seq"))
    return agg.select("port", "wxid", F.col("c.nickname").alias("nickname"), F.col("c.remark").alias("remark"),
                      F.coalesce(F.col("wxid").endswith(GROUP_SUFFIX), F.lit(False)).alias("is_group"),
                      F.col("c.groupOwnerWxid").alias("owner"),
                      F.col("c.groupMemberList.memberCount").alias("member_count"), "last_seq")


def roster(events: DataFrame) -> DataFrame:
    """Members of each group's latest member-details snapshot."""
    ev = events.where((F.col("type") == 203) & F.col("member_details").isNotNull())
    snap = ev.groupBy(F.col("member_details.wxid").alias("group_id")) \
        .agg(F.max("seq").alias("snapshot_seq"))
    latest = ev.join(snap, (ev["member_details.wxid"] == snap["group_id"]) & (ev["seq"] == snap["snapshot_seq"]),
                     "left_semi").dropDuplicates(["seq"])
    members = latest.select(F.col("member_details.wxid").alias("group_id"), F.col("seq").alias("snapshot_seq"),
                            F.posexplode("member_details.groupMemberDetails").alias("pos", "m"))
    last = F.max_by(F.col("m"), "pos")
    return (members.groupBy("group_id", F.col("m.wxid").alias("member"), "snapshot_seq")
            .agg(last.alias("m"))
            .select("group_id", "member", F.col("m.nickname").alias("nickname"),
                    F.col("m.groupNickname").alias("group_nickname"), F.col("m.inviterWxid").alias("inviter"),
                    "snapshot_seq"))


def group_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current member list of each group from its latest snapshot."""
    return roster(chat_events(spark, data_dir))


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member joining or leaving a group."""
    ev = unique_envelopes(chat_events(spark, data_dir)
                          .where((F.col("type") == 204) & F.col("member_event").isNotNull()))
    base = ev.select("seq", "event_time", F.col("member_event.wxid").alias("group_id"),
                     F.col("member_event.wxidJoin").alias("j"), F.col("member_event.wxidLeave").alias("l"))
    joins = base.select("seq", F.lit("join").alias("change"), F.posexplode("j").alias("position", "member"),
                        "group_id", "event_time")
    leaves = base.select("seq", F.lit("leave").alias("change"), F.posexplode("l").alias("position", "member"),
                         "group_id", "event_time")
    return joins.unionByName(leaves).select("seq", "change", F.col("position").cast("int").alias("position"),
                                            "group_id", "member", "event_time")


def group_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, speakers, most active member, joins and leaves of each chat group and UTC day.

    Messages are counted by speaker first, so a busy group costs one row per
    speaker and task."""
    envelopes = unique_envelopes(chat_events(spark, data_dir).where(F.col("type") == 202))
    sent = flatten_messages(envelopes, F.contains(F.col("m.content"), F.lit(":\n")).alias("has_speaker"))
    from_group, to_group = F.col("sender").endswith(GROUP_SUFFIX), F.col("recipient").endswith(GROUP_SUFFIX)
    group = F.when(from_group, F.col("sender")).when(to_group, F.col("recipient"))
    speaker = F.when(from_group & F.col("has_speaker") & (F.col("member") != ""), F.col("member"))
    by_speaker = (sent.select(group.alias("group_id"), utc_date("event_time").alias("day"), speaker.alias("speaker"))
                  .where("group_id is not null").groupBy("group_id", "day", "speaker").agg(F.count("*").alias("n")))
    spoken = F.when(F.col("speaker").isNotNull(), F.struct((-F.col("n")).alias("n"), "speaker"))
    talk = by_speaker.groupBy("group_id", "day").agg(
        F.sum("n").alias("n_messages"), F.count("speaker").alias("n_speakers"), F.min(spoken)["speaker"].alias("top_speaker"))
    moves = (membership_changes(spark, data_dir).where("group_id is not null")
             .groupBy("group_id", utc_date("event_time").alias("day"))
             .agg(F.count_if(F.col("change") == "join").alias("n_joined"), F.count_if(F.col("change") == "leave").alias("n_left")))
    zero = {c: 0 for c in ("n_messages", "n_speakers", "n_joined", "n_left")}
    return talk.join(moves, ["group_id", "day"], "full").fillna(zero)


def with_nicknames(msgs: DataFrame, events: DataFrame) -> DataFrame:
    """Speakers of group messages with their nickname in the latest roster of ``events``."""
    spoken = msgs.where(F.col("sender").endswith(GROUP_SUFFIX) & F.col("member").isNotNull() & (F.col("member") != ""))
    names = roster(events).select("group_id", "member", "nickname")
    return spoken.select("seq", "msg_index", F.col("sender").alias("group_id"), "member") \
        .join(names, ["group_id", "member"], "left") \
        .select("seq", "msg_index", "group_id", "member", "nickname")


def member_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest roster nickname of each group message's speaker."""
    return with_nicknames(messages(spark, data_dir), chat_events(spark, data_dir))


# ---------------------------------------------------------------- sessions and responses

SESSION_TYPES = [100, 102, 200, 201]


def session_aggregates(events: DataFrame) -> list[Column]:
    """Aggregates giving each port's state after its last session envelope,
    in ``seq`` order: pid from the last connect, login flag from the last
    connect/login/logout, and the disconnect count.  Rows must already be
    unique per ``seq``."""
    t = F.col("type")
    login = F.when(t == 200, F.lit(1)).when(t.isin(100, 201), F.lit(0))
    return [
        F.max_by(F.col("pid"), F.when(t == 100, F.col("seq"))).alias("pid"),
        F.max_by(login, F.when(t.isin(100, 200, 201), F.col("seq"))).alias("logged_in"),
        F.count(F.when(t == 102, 1)).cast("long").alias("n_disconnects"),
        F.max("seq").alias("last_seq"),
    ]


def session_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pid and login state per port, with disconnects counted."""
    ev = unique_envelopes(chat_events(spark, data_dir).where(F.col("type").isin(*SESSION_TYPES))
                          .select("seq", "port", "type", "pid"))
    return ev.groupBy("port").agg(*session_aggregates(ev))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session of each client port: how it began and ended, its logins and messages.

    A session runs from a connect through the first disconnect after it, or up
    to the port's next connect.  Connects and disconnects are counted along
    each port over range partitions, so a busy port is spread over many tasks:
    envelopes of a session share both counts."""
    kind = F.col("type")
    ev = unique_envelopes(chat_events(spark, data_dir).select(
        "port", "seq", "pid", "event_time", "type", F.coalesce(F.size("messages"), F.lit(0)).alias("n_messages")))
    marked = ev.withColumns({"connects": (kind == 100).cast("long"), "disconnects": (kind == 102).cast("long")})
    counted = running_counts(marked, "port", "seq", ["connects", "disconnects"])
    end = F.when(kind == 102, F.col("event_time"))
    parts = counted.where("cum_connects > 0").groupBy(
        "port", F.col("cum_connects").alias("session"), (F.col("cum_disconnects") - F.col("disconnects")).alias("closed")).agg(
        F.min("seq").alias("connect_seq"), F.min_by("pid", "seq").alias("pid"), F.min_by("event_time", "seq").alias("started_at"),
        F.max(end).alias("disconnected_at"), F.count_if(kind == 102).alias("n_ends"), F.count_if(kind == 200).alias("n_logins"),
        F.coalesce(F.sum(F.when((kind == 202) & (F.col("n_messages") > 0), F.col("n_messages"))), F.lit(0)).alias("n_messages"))
    # Envelopes between a disconnect and the next connect have a higher count and belong to no session.
    values = [c for c in parts.columns if c not in ("port", "session", "closed")]
    sessions = parts.groupBy("port", "session").agg(F.min_by(F.struct(*values), "closed").alias("own")).select("port", "session", "own.*")
    following = sessions.select("port", (F.col("session") - 1).alias("session"), F.col("started_at").alias("next_at"), F.lit(True).alias("again"))
    closed = F.col("n_ends") > 0
    return sessions.join(following, ["port", "session"], "left").select(
        "port", "connect_seq", "pid", "started_at",
        F.when(closed, F.col("disconnected_at")).otherwise(F.col("next_at")).alias("ended_at"),
        F.when(closed, "disconnect").when(F.col("again"), "reconnect").alias("ended_by"), "n_logins", "n_messages")


def response_filter() -> Column:
    t = F.col("type")
    return ~t.isin(*NON_RESPONSE_TYPES) & ~(t.isin(*ACK_TYPES) & (F.col("code") != 0))


def latest_per_id(responses: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("seq", "type", "code", "message", "port"), "seq")
    return responses.groupBy("id").agg(last.alias("r")).select("id", "r.seq", "r.type", "r.code", "r.message", "r.port")


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last response per request id (null id is one key of its own)."""
    return latest_per_id(chat_events(spark, data_dir).where(response_filter()))


def message_documents(envelopes: DataFrame) -> DataFrame:
    """One JSON document per message envelope: port and unsplit messages."""
    msg = F.transform("messages", lambda m: F.struct(
        m["wxidFrom"].alias("wxidFrom"), m["wxidTo"].alias("wxidTo"), m["type"].alias("type"),
        m["content"].alias("content"), m["timestamp"].alias("timestamp")))
    doc = F.to_json(F.struct(F.col("port"), msg.alias("messages")), {"ignoreNullFields": "false"})
    return envelopes.where(F.col("type") == 202).select("seq", "port", doc.alias("doc"))


def message_batches_json(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """JSON documents of message envelopes, written as JSON-lines text files
    (one file per task of the batch) and read back."""
    from finspark.session import work_dir

    docs = message_documents(unique_envelopes(chat_events(spark, data_dir).where(F.col("type") == 202)))
    path = out_path or work_dir(spark, "message_batches")
    docs.write.mode("overwrite").json(path)
    return spark.read.schema("seq long, port int, doc string").json(path)


# ---------------------------------------------------------------- dice game

_ROLL_SCHEMA = "emoji struct<_fromusername string>, gameext struct<_type string, _content string>"


def game_events(msgs: DataFrame) -> DataFrame:
    """Game-relevant messages with their group and position:
    ``(group_id, seq, msg_index, member, event, player, value)``."""
    group = (F.when(F.col("sender").endswith(GROUP_SUFFIX), F.col("sender"))
             .when(F.col("recipient").endswith(GROUP_SUFFIX), F.col("recipient")))
    text = F.col("kind") == "text"
    event = (F.when(text & (F.col("body") == GAME_TRIGGER), F.lit("trigger"))
             .when(text & (F.col("body") == GAME_START), F.lit("start"))
             .when(text & (F.col("body") == GAME_SETTLE), F.lit("settle"))
             .when(F.col("kind") == "emoji", F.lit("emoji")))
    staged = msgs.select(group.alias("group_id"), "seq", "msg_index", "member", "body", event.alias("event")) \
        .where(F.col("group_id").isNotNull() & F.col("event").isNotNull())
    x = F.from_xml(F.col("body"), _ROLL_SCHEMA)
    rolls = staged.withColumn("x", F.when(F.col("event") == "emoji", x))
    is_roll = (F.col("event") == "emoji") & (F.col("x.gameext._type") == "2")
    value = F.col("x.gameext._content").try_cast("int") - 3
    return (rolls.select("group_id", "seq", "msg_index", "member",
                         F.when(is_roll, F.lit("roll")).otherwise(F.col("event")).alias("event"),
                         F.when(is_roll, F.col("x.emoji._fromusername")).alias("player"),
                         F.when(is_roll, value).alias("value"))
            .where(F.col("event") != "emoji"))


def settle_rounds(events: DataFrame, cut_lineage: bool = True) -> DataFrame:
    """Highest and lowest players of the open round at each settle command.

    The first trigger fixes a group's admin and opens round 0; each start
    command by the admin opens the next round; only a player's first roll
    in a round counts; settling does not close the round.  Round numbers
    are running counts over a group's ordered events, computed with range
    partitions so a hot group is spread over many tasks.  The game events
    (a small filtered subset) are checkpointed once, so the branches below
    do not each rescan and re-parse the message archive.
    """
    pos = F.struct("seq", "msg_index")
    ev = events.withColumn("pos", pos)
    if cut_lineage:
        ensure_checkpoint_dir(ev.sparkSession)
        ev = ev.checkpoint(eager=True)
    admins = (ev.where(F.col("event") == "trigger").groupBy("group_id")
              .agg(F.min_by("member", "pos").alias("admin"), F.min("pos").alias("trigger_pos")))
    live = (ev.join(admins, "group_id")
            .where(F.col("pos") > F.col("trigger_pos"))
            .where(F.col("event").isin("roll") | (F.col("member") == F.col("admin")))
            .where(F.col("event") != "trigger"))
    starts = live.withColumn("is_start", F.when(F.col("event") == "start", 1).otherwise(0))
    numbered = running_counts(starts, "group_id", "pos", ["is_start"]).withColumnRenamed("cum_is_start", "round_no")
    rolls = (numbered.where((F.col("event") == "roll") & F.col("player").isNotNull() & F.col("value").isNotNull())
             .groupBy("group_id", "round_no", "player")
             .agg(F.min_by("value", "pos").alias("value"), F.min("pos").alias("roll_pos")))
    settles = numbered.where(F.col("event") == "settle").select("group_id", "round_no", "seq", "pos")
    marks = settles.select("group_id", "round_no", "pos", F.col("seq").alias("settle_seq"),
                           F.lit(None).cast("int").alias("value"))
    points = rolls.select("group_id", "round_no", F.col("roll_pos").alias("pos"),
                          F.lit(None).cast("long").alias("settle_seq"), "value")
    upto = (Window.partitionBy("group_id", "round_no").orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = (marks.unionByName(points)
              .withColumn("hi", F.max("value").over(upto)).withColumn("lo", F.min("value").over(upto))
              .where(F.col("settle_seq").isNotNull() & F.col("hi").isNotNull())
              .select("group_id", "round_no", "settle_seq", F.col("pos").alias("settle_pos"), "hi", "lo"))
    listed = rolls.join(ranged, ["group_id", "round_no"]).where(F.col("roll_pos") < F.col("settle_pos"))
    role = (F.when(F.col("value") == F.col("hi"), F.lit("highest"))
            .when((F.col("value") == F.col("lo")) & (F.col("hi") != F.col("lo")), F.lit("lowest")))
    return listed.select("group_id", F.col("round_no").cast("int").alias("round_no"), "settle_seq", "player",
                         "value", role.alias("role")).where(F.col("role").isNotNull())


def dice_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dice-game settlements: highest and lowest players per settle command."""
    return settle_rounds(game_events(messages(spark, data_dir)))


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

EVENT_KINDS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM chat_events ORDER BY seq)
SELECT seq, port, type,
       CASE WHEN type BETWEEN 300 AND 399 THEN 'response'
            WHEN type = 100 THEN 'connect' WHEN type = 101 THEN 'heartbeat' WHEN type = 102 THEN 'disconnect'
            WHEN type = 200 THEN 'login' WHEN type = 201 THEN 'logout' WHEN type = 202 THEN 'messages'
            WHEN type = 203 THEN 'member_details' WHEN type = 204 THEN 'member_event'
            WHEN type = 400 THEN 'account' WHEN type = 401 THEN 'contact_list'
            WHEN type = 402 THEN 'contact_details' WHEN type = 403 THEN 'group_created' ELSE 'other' END AS type_name,
       code <> 0 AS success, CAST(coalesce(len(messages), 0) AS INTEGER) AS n_messages
FROM e
"""

SESSION_STATUS_SQL = """
WITH e AS (SELECT DISTINCT seq, port, type, pid FROM chat_events WHERE type IN (100, 102, 200, 201))
SELECT port,
       arg_max(pid, seq) FILTER (WHERE type = 100) AS pid,
       arg_max(CASE WHEN type = 200 THEN 1 ELSE 0 END, seq) FILTER (WHERE type IN (100, 200, 201)) AS logged_in,
       CAST(count(*) FILTER (WHERE type = 102) AS BIGINT) AS n_disconnects,
       max(seq) AS last_seq
FROM e GROUP BY port
"""

CLIENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM chat_events),
c AS (SELECT *, lead(seq) OVER w AS next_seq, lead(event_time) OVER w AS next_at
      FROM e WHERE type = 100 WINDOW w AS (PARTITION BY port ORDER BY seq)),
s AS (SELECT c.*, (SELECT min(d.seq) FROM e d WHERE d.type = 102 AND d.port = c.port AND d.seq > c.seq
                   AND (c.next_seq IS NULL OR d.seq < c.next_seq)) AS end_seq FROM c)
SELECT s.port, s.seq AS connect_seq, s.pid, s.event_time AS started_at,
       CASE WHEN end_seq IS NOT NULL THEN (SELECT event_time FROM e WHERE e.seq = end_seq) ELSE next_at END AS ended_at,
       CASE WHEN end_seq IS NOT NULL THEN 'disconnect' WHEN next_seq IS NOT NULL THEN 'reconnect' END AS ended_by,
       count(*) FILTER (WHERE i.type = 200) AS n_logins,
       CAST(coalesce(sum(len(i.messages)) FILTER (WHERE i.type = 202), 0) AS BIGINT) AS n_messages
FROM s JOIN e i ON i.port = s.port AND i.seq >= s.seq AND (next_seq IS NULL OR i.seq < next_seq) AND (end_seq IS NULL OR i.seq <= end_seq)
GROUP BY ALL
"""

LATEST_RESPONSES_SQL = """
WITH e AS (SELECT * FROM chat_events
           WHERE type NOT IN (100, 101, 102, 200, 201, 202)
             AND NOT (type IN (301, 303, 304, 312, 313, 315, 318) AND code <> 0))
SELECT id, seq, type, code, message, port FROM e
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

ACCOUNT_PROFILES_SQL = """
SELECT account.wxid AS wxid, port, account.nickname AS nickname, account.sex AS sex, account.city AS city,
       account.province AS province, account.country AS country, seq AS last_seq
FROM chat_events WHERE type = 400 AND account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account.wxid ORDER BY seq DESC) = 1
"""

MEMBERSHIP_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM chat_events WHERE type = 204 AND member_event IS NOT NULL ORDER BY seq)
SELECT seq, 'join' AS change, CAST(i - 1 AS INTEGER) AS position, member_event.wxid AS group_id,
       member_event.wxidJoin[i] AS member, event_time
FROM e, range(1, coalesce(len(member_event.wxidJoin), 0) + 1) t(i)
UNION ALL
SELECT seq, 'leave', CAST(i - 1 AS INTEGER), member_event.wxid, member_event.wxidLeave[i], event_time
FROM e, range(1, coalesce(len(member_event.wxidLeave), 0) + 1) t(i)
"""

CHAT_MESSAGES_FLAT_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM chat_events WHERE type = 202 ORDER BY seq),
m AS (SELECT seq, port, event_time, CAST(i - 1 AS INTEGER) AS msg_index, messages[i] AS m
      FROM e, range(1, coalesce(len(messages), 0) + 1) t(i)),
s AS (SELECT *, m.wxidFrom AS sender, m.content AS content, strpos(m.content, ':' || chr(10)) AS pos,
             coalesce(suffix(m.wxidFrom, '@chatroom'), false) AS grp FROM m)
SELECT seq, msg_index, port, event_time, sender, m.wxidTo AS recipient, m.type AS msg_type,
       CASE m.type WHEN 1 THEN 'text' WHEN 3 THEN 'image' WHEN 37 THEN 'contact_request' WHEN 43 THEN 'video'
                   WHEN 47 THEN 'emoji' WHEN 49 THEN 'xml' WHEN 10000 THEN 'system' ELSE 'other' END AS kind,
       CASE WHEN grp THEN (CASE WHEN pos > 0 THEN substr(content, 1, pos - 1) ELSE content END) ELSE '' END AS member,
       CASE WHEN grp AND pos > 0 THEN substr(content, pos + 2) ELSE content END AS body,
       CASE WHEN m.timestamp <> 0 THEN to_timestamp(m.timestamp) END AS msg_time,
       m.file AS file, m.overview AS overview, m.imageOverview.imageSize AS image_size
FROM s
"""

KEYWORD_ROUTES_SQL = f"""
WITH f AS ({CHAT_MESSAGES_FLAT_SQL})
SELECT seq, msg_index, sender,
       CASE WHEN contains(body, '在吗') THEN 'away_notice' WHEN contains(body, '图') THEN 'send_image'
            ELSE 'chatbot_reply' END AS route
FROM f WHERE kind = 'text' AND NOT contains(sender, '@chatroom') AND body IS NOT NULL
"""

CONTACT_LIST_SQL = """
WITH e AS (SELECT * FROM chat_events WHERE type IN (401, 402)),
s AS (SELECT port, seq, i AS pos, contacts[i] AS c FROM e, range(1, coalesce(len(contacts), 0) + 1) t(i))
SELECT port, c.wxid AS wxid, c.nickname AS nickname, c.remark AS remark,
       coalesce(suffix(c.wxid, '@chatroom'), false) AS is_group, c.groupOwnerWxid AS owner,
       c.groupMemberList.memberCount AS member_count, seq AS last_seq
FROM s
QUALIFY row_number() OVER (PARTITION BY port, c.wxid ORDER BY seq DESC, pos DESC) = 1
"""

GROUP_ROSTER_SQL = """
WITH e AS (SELECT * FROM chat_events WHERE type = 203 AND member_details IS NOT NULL),
snap AS (SELECT member_details.wxid AS group_id, max(seq) AS snapshot_seq FROM e GROUP BY 1),
latest AS (SELECT DISTINCT ON (e.seq) e.* FROM e JOIN snap
           ON e.member_details.wxid = snap.group_id AND e.seq = snap.snapshot_seq ORDER BY e.seq),
m AS (SELECT member_details.wxid AS group_id, seq AS snapshot_seq, i AS pos,
             member_details.groupMemberDetails[i] AS m
      FROM latest, range(1, coalesce(len(member_details.groupMemberDetails), 0) + 1) t(i))
SELECT group_id, m.wxid AS member, m.nickname AS nickname, m.groupNickname AS group_nickname,
       m.inviterWxid AS inviter, snapshot_seq
FROM m QUALIFY row_number() OVER (PARTITION BY group_id, m.wxid ORDER BY pos DESC) = 1
"""
