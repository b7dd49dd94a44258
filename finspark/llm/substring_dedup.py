"""Passages of many words that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.llm.fm_index import FMIndex, repeated_spans
from finspark.session import ensure_checkpoint_dir, ship_package

#: Words that one index holds, on average.
SHARD_WORDS = 500_000
#: Sections under one anchor that still go to one index, about half of what it holds.
ANCHOR_SECTIONS = 5000
#: Tell rows apart, also those that share an id; rows equal in both are copies and have equal passages.
ROW = ["doc_id", "own"]


def word_list(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ mixed >> np.uint64(29)


def sections(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of a text into runs that equal windows share.

    Every window is filed under its smallest gram hash, its anchor; equal
    windows have the same anchor wherever they stand.  Returns the first window
    of each run, the number of windows, the anchor, and how often that occurs
    in the run.
    """
    gram, size = hashes, 1
    while size * 4 <= window:
        gram, size = _join(gram[:-size], gram[size:]), size * 2
    width = window - size + 1
    anchor, reach = gram, 1
    while reach * 2 <= width:
        anchor, reach = np.minimum(anchor[:-reach], anchor[reach:]), reach * 2
    if reach < width:
        anchor = np.minimum(anchor[: len(anchor) - width + reach], anchor[width - reach:])
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(start, len(anchor)))
    # Text that repeats itself has long runs; pieces of it are mostly equal and then held once.
    pieces = -(-count // width)
    run = np.repeat(np.arange(len(start)), pieces)
    offset = (np.arange(len(run)) - (np.cumsum(pieces) - pieces)[run]) * width
    start, count = start[run] + offset, np.minimum(count[run] - offset, width)
    times = np.ones(len(start), np.int64)
    if len(np.unique(gram)) < len(gram):
        times = np.array([(gram[s:s + n + width - 1] == anchor[s]).sum() for s, n in zip(start, count)])
    return start, count, anchor[start], times


def find_sections(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, own, start, n, anchor, body, times`` of every section; ``body`` is a hash of its words."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = []
            for doc_id, own, text in zip(batch["doc_id"], batch["own"], batch["text"]):
                hashes = _word_hashes(word_list(text))
                if len(hashes) >= window:
                    start, n, anchor, times = sections(hashes, window)
                    body = [xxhash.xxh3_64_intdigest(hashes[s:e]) for s, e in zip(start.tolist(), (start + n + window - 1).tolist())]
                    columns.append((np.full(len(start), doc_id), np.full(len(start), own), start, n, anchor.view(np.int64),
                                    np.array(body, np.uint64).view(np.int64), times))
            if columns:
                yield pd.DataFrame(dict(zip((*ROW, "start", "n", "anchor", "body", "times"),
                                            map(np.concatenate, zip(*columns)))))

    return docs.mapInPandas(cut, "doc_id long, own int, start int, n int, anchor long, body long, times int")


def search_shard(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Index the sections of a shard and stream them against it: ``anchor, body, low, high``."""
    rows = rows.drop_duplicates(["anchor", "body"])
    bodies = [np.frombuffer(b, np.uint64) for b in rows["words"]]
    # Further copies of a section add nothing: two in the index make all of it repeated.
    parts = bodies + [b for b, copies in zip(bodies, rows["copies"]) if copies > 1]
    values, text = np.unique(np.concatenate(parts), return_inverse=True)
    ends = np.cumsum([len(p) for p in parts])
    text = np.insert(text + 1, ends, 0)  # a closing zero after each
    ends = ends + np.arange(len(parts))
    own_ends = ends[: len(bodies)]
    starts = own_ends - [len(b) for b in bodies]
    index = FMIndex(text, len(values) + 1, max(map(len, bodies)))
    section, low, high = repeated_spans(index, text, starts, own_ends, window)
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[section], "body": rows["body"].to_numpy()[section],
                         "low": low - starts[section], "high": high - starts[section]})


def _windows_of_crowds(docs: DataFrame, crowded: DataFrame, window: int) -> DataFrame:
    """Repeated windows of sections whose anchor has too many for one index: ``anchor, body, low, high``.

    Equal windows have the same anchor, so each window is counted by its hash
    on its own, wherever its section lies.  Neighbouring windows are then put
    together, so a section comes back as few spans.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["sections"]):
                hashes = _word_hashes(word_list(text))
                rows += [(s["anchor"], s["body"], s["copies"], k, xxhash.xxh3_64_intdigest(hashes[s["start"] + k:s["start"] + k + window]))
                         for s in wanted for k in range(s["n"])]
            out = pd.DataFrame(rows, columns=["anchor", "body", "copies", "low", "words"])
            yield out.assign(words=np.array(out["words"], np.uint64).view(np.int64))

    windows = (docs.join(_by_document(crowded), ROW).select("text", "sections")
               .mapInPandas(cut, "anchor long, body long, copies long, low int, words long").checkpoint())
    twice = (windows.groupBy("anchor", "words").agg(F.sum("copies").alias("n")).where("n > 1")
             .select("anchor", "words").checkpoint())
    places = windows.join(twice, ["anchor", "words"]).groupBy("anchor", "body").agg(F.collect_set("low").alias("at"))
    first = F.array_sort(F.filter("at", lambda low: ~F.array_contains("at", low - 1)))
    last = F.array_sort(F.filter("at", lambda low: ~F.array_contains("at", low + 1)))
    return places.select("anchor", "body", F.inline(F.zip_with(
        first, last, lambda low, high: F.struct(low.alias("low"), (high + window).alias("high")))))


def _by_document(distinct: DataFrame) -> DataFrame:
    return distinct.groupBy("at.doc_id", "at.own").agg(
        F.collect_list(F.struct("anchor", "body", "copies", "at.start", "at.n")).alias("sections"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Find every passage of ``window`` words or more that also starts elsewhere.

    The corpus is cut into sections so that equal windows always fall under
    the same anchor, and sections whose anchor occurs only once are set aside:
    nothing in them can repeat.  The others are dealt by anchor to shards.
    Each shard builds a compressed index of its distinct sections and searches
    them backwards in it.  A shard therefore answers for all windows it holds,
    and the work grows in proportion to the corpus.  A passage that very many
    documents quote in different surroundings has too many sections under one
    anchor for a shard; their windows are counted one by one.

    Returns ``doc_id, text, spans`` for every row; ``spans`` lists ``low, high``
    word places that may overlap, and is null where nothing repeats.  Null texts
    have no words.  Rows may lack an id or share one: each is judged by its own
    text, and repeated rows are copies of each other.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    docs = given.select("id", F.coalesce("id", F.xxhash64("text")).alias("doc_id"), F.hash("text").alias("own"), "text")
    found = find_sections(docs, window)
    shared = (found.groupBy("anchor").agg(F.sum("times").alias("times"), F.count("*").alias("n")).where("times > 1")
              .select("anchor", (F.col("n") > ANCHOR_SECTIONS).alias("crowded")).checkpoint())
    held = found.join(shared, "anchor").drop("times").checkpoint()

    distinct = held.groupBy("anchor", "body", "crowded").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW, "start", "n")).alias("at"))

    def quote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["sections"]):
                hashes = _word_hashes(word_list(text))
                rows += [(s["anchor"], s["body"], s["copies"], hashes[s["start"]:s["start"] + s["n"] + window - 1].tobytes())
                         for s in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "body", "copies", "words"])

    n_words, any_crowded = held.agg(F.coalesce(F.sum(F.col("n") + window - 1), F.lit(0)), F.bool_or("crowded")).first()
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, ceil(n_words / SHARD_WORDS))))
    repeats = (docs.join(_by_document(distinct.where("not crowded")), ROW).select("text", "sections")
               .mapInPandas(quote, "anchor long, body long, copies long, words binary")
               .groupBy(shard.alias("shard"))
               .applyInPandas(lambda rows: search_shard(rows, window), "anchor long, body long, low int, high int"))
    if any_crowded:
        repeats = repeats.unionByName(_windows_of_crowds(docs, distinct.where("crowded"), window))
    spans = (held.join(repeats, ["anchor", "body"])
             .groupBy(*ROW).agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"),
                                                            (F.col("start") + F.col("high")).alias("high"))).alias("spans")))
    return docs.join(spans, ROW, "left").select(F.col("id").alias("doc_id"), "text", "spans")


def remove_spans(passages: DataFrame) -> DataFrame:
    """Texts without the words in their spans: ``doc_id, text, n_words, n_removed``.

    Single spaces join what is left; ``n_words`` counts the words before.
    """
    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            words = word_list(text)
            keep = np.ones(len(words), bool)
            for span in own if own is not None else ():
                keep[span["low"]:span["high"]] = False
            left = b" ".join(words[i] for i in np.flatnonzero(keep))
            rows.append((left.decode("utf-8", "surrogatepass"), len(words), len(words) - int(keep.sum())))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return passages.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
