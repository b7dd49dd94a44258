"""SimHash fingerprints and an exact search for near ones."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.llm.components import connected_components
from finspark.session import ensure_checkpoint_dir, ship_package

BITS = 64
#: Fingerprints compared in one task call, and in one tile of that.
GROUP_ROWS, TILE_ROWS = 4096, 256


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text as a signed integer; 0 if it has no word.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time.  A text shorter than a shingle is one
    shingle.  A bit is set if over half of the shingles' XXH64 values set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count, total, digest = np.zeros(BITS, np.int64), len(words) - size + 1, xxhash.xxh64_intdigest
    for start in range(0, total, 1 << 16):
        n = min(1 << 16, total - start)
        values = np.fromiter((digest(next(shingles), seed) for _ in range(n)), ">u8", n)
        count += np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > total).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of a text column."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def _pieces(value: Column, bits: int, parts: int) -> list[tuple[Column, Column, int]]:
    """Cut the lowest ``bits`` bits into parts: each part, all other bits, and how many those are."""
    cut = [bits * k // parts for k in range(parts + 1)]

    def mask(n: int) -> Column:
        return F.lit((1 << n) - 1)

    out = []
    for low, high in zip(cut, cut[1:]):
        below = value.bitwiseAND(mask(low))
        above = F.shiftleft(F.shiftrightunsigned(value, high), low) if high < BITS else F.lit(0)
        out.append((F.shiftrightunsigned(value, low).bitwiseAND(mask(high - low)), below.bitwiseOR(above), bits - high + low))
    return out


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= distance)


def link_tiles(values: np.ndarray, distance: int) -> np.ndarray:
    """Label distinct fingerprints so that linked ones get one label.

    Values are ordered by their bit count and cut into tiles.  Every pair of
    tiles is compared in full by exclusive-or and bit count, except pairs whose
    bit counts lie further apart than ``distance``.
    """
    order = np.argsort(np.bitwise_count(values), kind="stable")
    sorted_values, label = values[order], np.arange(len(values))
    counts = np.bitwise_count(sorted_values).astype(int)
    for i in range(0, len(values), TILE_ROWS):
        tile = sorted_values[i:i + TILE_ROWS]
        last = np.searchsorted(counts, counts[min(i + TILE_ROWS, len(values)) - 1] + distance, "right")
        for j in range(i, last, TILE_ROWS):
            a, b = _near(tile, sorted_values[j:j + TILE_ROWS], distance)
            a, b = a + i, b + j
            while (differ := label[a] != label[b]).any():
                a, b = a[differ], b[differ]
                high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
                np.minimum.at(label, high, low)
                while (label[label] != label).any():
                    label = label[label]
    out = np.empty_like(values)
    out[order] = sorted_values[label]
    return out


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links that connect all fingerprints (``fingerprint``, distinct) within ``distance`` bits.

    Two such fingerprints agree in at least one of ``distance + 1`` parts, and
    in at least one of as many parts of the remaining bits.  Fingerprints
    therefore meet under the hash of each such pair of parts; hashes are dealt
    into groups of a few thousand, and each group is compared tile by tile.
    The work grows in proportion to the input.  A group returns one link per
    fingerprint at most, however many pairs are near.
    """
    parts = distance + 1
    keys = [F.xxhash64(F.lit(i), F.lit(j), part, inner)
            for i, (part, rest, bits) in enumerate(_pieces(F.col("fingerprint"), BITS, parts))
            for j, (inner, _, _) in enumerate(_pieces(rest, bits, parts))]
    groups = max(1, ceil(prints.count() * len(keys) / GROUP_ROWS))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].drop_duplicates().to_numpy().view(np.uint64)
        linked = link_tiles(values, distance)
        found = linked != values
        return pd.DataFrame({"a": values[found].view(np.int64), "b": linked[found].view(np.int64)})

    return (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
            .groupBy(F.pmod("key", F.lit(groups)).alias("cell"))
            .applyInPandas(compare, "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits)
    ``, component_id``, the smallest id in the group.  Null and empty texts
    have fingerprint zero and are linked like any other; repeated rows are
    returned as often as they come.  A null id never names a group that has
    another id.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"),
                         fingerprints(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(near_fingerprints(prints, distance), "a", "b")
    linked = prints.join(parts, prints["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest id of each group, with all its columns; rows without an id stay."""
    groups = simhash_groups(docs, id_col, text_col, shingle_words, distance)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc")[id_col] == F.col("id"), "left_anti").select("doc.*")
