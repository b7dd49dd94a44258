"""Toxicity scores from the most similar labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.session import ship_package

WORD = re.compile(r"\w+")
BLOCK_ROWS = 64


def term_counts(text: str | None) -> Counter:
    """Short words and the first four, five and six letters of longer ones, lower-cased, and how often each occurs.

    Beginnings stand for the many forms that inflected languages give a word.
    """
    words = WORD.findall((text or "").lower())
    counts = Counter(w for w in words if len(w) < 4)
    for length in (4, 5, 6):
        counts.update([w[:length] for w in words if len(w) >= length])
    return counts


class NearestExamples:
    """Exact cosine search over TF-IDF vectors of labelled examples.

    ``postings`` has one row per example and term: ``id, label, term, n``.
    Examples with similar terms are numbered together and cut into blocks.  For
    each term and block the index keeps the largest weight, so the sum over a
    query's terms bounds every similarity in a block.  Blocks are read from the
    highest bound down until none can hold a nearer example.
    """

    def __init__(self, postings: pd.DataFrame, n_examples: int, base_rate: float, neighbours: int = 15):
        self.base_rate, self.neighbours = base_rate, neighbours
        spread = postings.groupby("term")["id"].nunique()
        self.idf = {t: log((1 + n_examples) / (1 + d)) + 1 for t, d in spread.items()}
        rows = postings.assign(w=(1 + np.log(postings["n"])) * postings["term"].map(self.idf))
        rows["w"] /= np.sqrt((rows["w"] ** 2).groupby(rows["id"]).transform("sum"))
        main = rows.sort_values(["w", "term"], ascending=[False, True]).drop_duplicates("id")
        order = main.sort_values(["term", "w", "id"], ascending=[True, False, True])
        self.ids, self.labels = order["id"].to_numpy(), order["label"].to_numpy(float)
        rows["at"] = rows["id"].map(pd.Series(np.arange(len(order)), order["id"].to_numpy()))
        self.blocks = -(-len(order) // BLOCK_ROWS)
        self.lists: dict[str, tuple] = {}
        for term, own in rows.sort_values("at").groupby("term"):
            at, w = own["at"].to_numpy(), own["w"].to_numpy()
            most = np.zeros(self.blocks)
            np.maximum.at(most, at // BLOCK_ROWS, w)
            self.lists[term] = at, w, most, np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK_ROWS)

    def nearest(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples that share a term with the text."""
        terms = [t for t in counts if t in self.lists]
        if not terms:
            return np.zeros(0, int), np.zeros(0)
        weight = np.array([(1 + log(counts[t])) * self.idf[t] for t in terms])
        weight /= np.sqrt((weight ** 2).sum())
        bound = sum(q * self.lists[t][2] for q, t in zip(weight, terms))
        at, near = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= (near[-1] if len(near) == self.neighbours else 0):
                break
            score = np.zeros(BLOCK_ROWS)
            for q, t in zip(weight, terms):
                places, weights, _, cut = self.lists[t]
                own = slice(cut[block], cut[block + 1])
                score[places[own] - block * BLOCK_ROWS] += q * weights[own]
            hit = np.flatnonzero(score)
            at, near = np.append(at, hit + block * BLOCK_ROWS), np.append(near, score[hit])
            best = np.lexsort((at, -near))[: self.neighbours]
            at, near = at[best], near[best]
        return at, near

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of toxic votes, each weighted by similarity, and the three nearest ids.

        The base rate counts as one more vote of weight one half, so a text
        that is like no example gets the base rate.
        """
        at, near = self.nearest(term_counts(text))
        return float((near @ self.labels[at] + self.base_rate / 2) / (near.sum() + 0.5)), self.ids[at[:3]].tolist()


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_examples: int = 20_000, min_examples: int = 4,
                   min_association: float = 30.0, neighbours: int = 15) -> NearestExamples:
    """Index about ``max_examples`` labelled documents, chosen by a hash of the id.

    In long documents a few telling words drown among hundreds of others.
    Vectors therefore hold only terms whose presence is tied to the label: a
    chi-squared statistic of at least ``min_association`` and ``min_examples``
    documents.  The sample bounds their number.  Labels without a document and
    null labels are ignored; copies of a text count once, and as toxic if one
    of them is.
    """
    ship_package(docs.sparkSession)
    marked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")))
    share = max_examples / max(1, marked.count())
    marked = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, label, text in zip(batch["id"], batch["label"], batch["text"]):
                found = term_counts(text) or {"": 1}
                yield pd.DataFrame({"id": id_, "label": label, "term": list(found), "n": list(found.values())})

    # The sample is bounded by its parameter, so its ids can be sent to every task.
    postings = (texts.join(F.broadcast(marked), "id").groupBy("text").agg(F.min("id").alias("id"), F.max("label").alias("label"))
                .mapInPandas(count, "id long, label int, term string, n long").checkpoint())
    n, positive = postings.groupBy("id").agg(F.max("label").alias("label")).agg(
        F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    a, d = F.sum("label"), F.count("*")
    expected = d * F.lit(positive / max(n, 1))
    chi = F.pow(a - expected, F.lit(2)) * n / (expected * F.lit(1 - positive / max(n, 1)) * F.nullif(n - d, F.lit(0)))
    terms = (postings.where("term != ''").groupBy("term").agg(d.alias("d"), chi.alias("chi") if 0 < positive < n else F.lit(None).cast("double").alias("chi"))
             .where((F.col("d") >= min_examples) & (F.col("chi") >= min_association)).select("term"))
    return NearestExamples(postings.join(F.broadcast(terms), "term").toArrow().to_pandas(), n, positive / max(n, 1), neighbours)


def toxicity(text: Column, examples: NearestExamples) -> Column:
    """Struct column ``score, evidence`` of a text column.

    ``score`` lies between 0 and 1, ``evidence`` has the ids of up to three
    nearest examples.  Null and empty texts get the base rate.
    """
    shared = SparkSession.active().sparkContext.broadcast(examples)

    @F.pandas_udf("score double, evidence array<long>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "evidence"])

    return compute(text)
