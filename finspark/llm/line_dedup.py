"""Repeated and nearly repeated lines across all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finspark.session import ensure_checkpoint_dir

#: Hashes are summed over a line; this many bits leave room for 2**23 words.
SUM_BITS = 40
#: Size of the filter that picks candidate lines out of a scan: 4,096 bitmaps of 4 KB, however many lines there are.
FILTER_BITS = 1 << 27
#: Anything but white space, also outside ASCII.
NOT_BLANK = r"[^\s\p{Z}]"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _place_hash(word: str, place: Column, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), F.col(word), place).bitwiseAND(F.lit((1 << SUM_BITS) - 1))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 5) -> DataFrame:
    """Lines that repeat an earlier one, with at most one word inserted, deleted or changed.

    Lines are separated by line feeds and ordered by document id and number.
    A line goes if an earlier line has the same words, however few.  Of lines
    of at least ``min_words`` words, one also goes if an earlier one is one
    word edit away; one word is too much of shorter lines.  Blank lines stay.
    Words are separated by spaces, so text written without them is one word.
    Decisions are made on the input, so a line also goes for an earlier one
    that itself goes.

    Near lines are found by their deletion neighbourhood.  Of two lines one
    edit apart, the first or the last half is equal, so only lines that share a
    half with another are expanded.  For these, the words around every deleted
    word are hashed as a sum over places, which takes one pass over a line of
    any length.  Equal variants with the same gap are one changed word apart; a
    variant equal to a whole line is one inserted word apart.  Groups of
    variants are reduced to their earliest line, never to pairs, and each
    link is confirmed on the words themselves.

    Returns ``doc_id, line_no, first_doc_id, first_line_no``: each line that
    goes and the earlier line it repeats.  Null texts have no lines.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n = F.size("words")
    halves = F.array(*(
        F.xxhash64(F.lit(end), size, F.slice("words", F.when(F.lit(end == "first"), 1).otherwise(n - half + 1), half))
        for size in (n, n - 1) for half in [F.floor(size / 2).cast("int")] for end in ("first", "last")))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.split(text_col, "\n").alias("lines")).where("doc_id is not null")
    lines = (docs.select("doc_id", F.posexplode(F.transform("lines", _words)).alias("line_no", "words"))
             .where(F.exists("words", lambda word: word.rlike(NOT_BLANK)))
             .select(F.struct("doc_id", "line_no").alias("at"), F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"),
                     F.when(n >= min_words, halves).alias("halves")))
    distinct = (lines.groupBy("h1", "h2").agg(F.min(F.struct("at", "halves")).alias("first"))
                .select("h1", "h2", "first.*").checkpoint())

    half = distinct.select("at", F.posexplode("halves").alias("end", "half"))
    shared = half.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    candidates = (half.join(shared, "half").groupBy("at")
                  .agg(F.bool_or(F.expr("end % 2 = 0")).alias("same_first"), F.bool_or(F.expr("end % 2 = 1")).alias("same_last")))
    near = _near_lines(docs, candidates)

    first = distinct.join(near, distinct["at"] == near["later"], "left").select(
        "h1", "h2", F.col("at").alias("own"), F.least("earlier", "at").alias("first"))
    return (lines.select("at", "h1", "h2").join(first, ["h1", "h2"]).where(F.col("at") != F.col("first"))
            .select("at.*", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")))


def _marked_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose ``at`` is in ``wanted``, and a few others: ``at, line``.

    The places are marked in a filter of fixed size, which every task of the
    scan looks up, so that only these lines are shuffled afterwards.
    """
    bit = F.pmod(F.xxhash64("at"), F.lit(FILTER_BITS))
    marks = (wanted.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("place"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("marks")))
    marked = F.expr("getbit(cast(conv(hex(substring(marks, cast(place div 8 + 1 as int), 1)), 16, 10) as int), cast(place % 8 as int)) = 1")
    return (docs.select("doc_id", F.posexplode("lines").alias("line_no", "line"))
            .select(F.struct("doc_id", "line_no").alias("at"), "line")
            .select("at", "line", F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("place"))
            .join(F.broadcast(marks), "bucket").where(marked).select("at", "line"))


def _near_lines(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Earliest line one word edit away from each candidate, where it is earlier: ``later, earlier``."""
    lines = (_marked_lines(docs, candidates).join(candidates, "at")
             .select("at", "same_first", "same_last", _words(F.col("line")).alias("words"))
             .dropDuplicates(["at"]).checkpoint())
    line = Window.partitionBy("at")
    upto = line.orderBy("gap")
    size = F.size("words")
    word = lines.repartition("at").select(
        "at", F.when(F.col("same_last"), F.lit(0)).otherwise(F.floor((size - 1) / 2)).alias("from"),
        F.when(F.col("same_first"), size).otherwise(size - F.floor((size - 1) / 2)).alias("to"),
        F.posexplode("words").alias("gap", "word"))
    sums = []
    for salt in (0, 1):
        here, moved = _place_hash("word", F.col("gap"), salt), _place_hash("word", F.col("gap") - 1, salt)
        sums += [(F.sum(here).over(upto) - here + F.sum(moved).over(line) - F.sum(moved).over(upto)).alias(f"v{salt}"),
                 F.sum(here).over(line).alias(f"whole{salt}")]
    # The edit lies outside the half that is shared.
    sums = word.select("at", "gap", "from", "to", *sums)
    variants = sums.where("gap = 0 or gap >= from and gap < to").drop("from", "to").checkpoint()

    key = ["v0", "v1", "gap"]
    earliest = variants.groupBy(*key).agg(F.min("at").alias("earlier"), F.count("*").alias("n")).where("n > 1")
    changed = (variants.join(earliest, key).where(F.col("at") != F.col("earlier"))
               .select(F.col("at").alias("a"), F.col("gap").alias("a_gap"), F.col("earlier").alias("b"), F.col("gap").alias("b_gap")))
    whole = variants.where("gap = 0").select(F.col("at").alias("b"), F.col("whole0").alias("v0"), F.col("whole1").alias("v1"))
    inserted = variants.join(whole, ["v0", "v1"]).select(
        F.col("at").alias("a"), F.col("gap").alias("a_gap"), "b", F.lit(None).cast("int").alias("b_gap"))

    def without(words: str, gap: str) -> Column:
        cut = F.concat(F.slice(words, 1, F.col(gap)), F.slice(words, F.col(gap) + 2, F.size(words)))
        return F.when(F.col(gap).isNull(), F.col(words)).otherwise(cut)

    text = {side: lines.select(F.col("at").alias(side), F.col("words").alias(f"{side}_words")) for side in "ab"}
    return (changed.unionByName(inserted).join(text["a"], "a").join(text["b"], "b")
            .where(without("a_words", "a_gap") == without("b_words", "b_gap"))
            .groupBy(F.greatest("a", "b").alias("later")).agg(F.min(F.least("a", "b")).alias("earlier")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """Documents without their repeated lines, with all their columns.

    A document that loses every line stays, with an empty text.
    """
    gone = (repeated_lines(docs, id_col, text_col, min_words)
            .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("gone")))
    own_text = F.col("doc")[text_col]
    lines = F.split(own_text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), own_text).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc")[id_col] == F.col("id"), "left")
            .select(*((text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns)))
