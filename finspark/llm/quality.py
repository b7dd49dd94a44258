"""Quality rules: counts that tell junk from prose, and distance to the usual histograms of a language."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finspark.session import ensure_checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Characters counted one by one; white space and all others, mostly small letters, are two more classes.
CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\x22()\-]", SYMBOLS)
#: Languages with a smaller share of the documents share one reference, so there are 1,001 at most.
LEAST_SHARE = 0.001
#: Words in a window that counts as repeated.
WINDOW = 5


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` mentions it inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _covered_by_repeats(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""
    def hash_at(ordered: Column, k: Column) -> Column:
        return F.get(ordered, k).getField("hash")

    def starts(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, k: F.coalesce(hash_at(ordered, k - 1) == w["hash"], F.lit(False))
                         | F.coalesce(hash_at(ordered, k + 1) == w["hash"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda w: w["start"]))

    # Each repeated window adds its words up to the next repeated one.
    def total(first: Column) -> Column:
        added = F.transform(first, lambda s, k: F.least(F.get(first, k + 1) - s, F.lit(WINDOW)))
        return F.aggregate(added, F.lit(0), lambda n, more: n + more)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    return once(once(ordered, starts), total)


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice in the array."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
                           lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    return once(once(F.transform(words, lambda w: F.xxhash64(w)), windows),
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered_by_repeats(w)))


def js_distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as shares; null if one is null."""
    def against_middle(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(a, b, lambda p, q: against_middle(p, q) + against_middle(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, more: total + more) / 2, F.lit(0.0)))


def _shares(counts: Column, total: Column) -> Column:
    """Share of each bin, with what no bin counted in front."""
    rest = once(counts, lambda c: F.concat(F.array(total - F.aggregate(c, F.lit(0), lambda n, more: n + more)), c))
    return F.transform(rest, lambda n: n / total)


def _common_words(texts: DataFrame, n_common: int) -> DataFrame:
    """The most frequent lower-cased words of each reference: ``reference, common``."""
    counts = (texts.select("reference", F.explode(split_words(F.lower("text"))).alias("word"))
              .groupBy("reference", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("reference").orderBy(F.desc("n"), "word"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= n_common)
            .groupBy("reference").agg(F.sort_array(F.collect_list("word")).alias("common")))


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     n_common: int = 25, guard_words: int = 50) -> DataFrame:
    """Counts of each text, and its distance to the histograms of its language.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, class_distance, word_distance``.

    Words are runs of anything but ASCII white space.  A duplicate line holds
    a word and equals an earlier line of its text.  The references of a
    language are the average shares of character classes and of its most
    frequent words over all its documents of at least ``guard_words`` words, so
    one long text weighs no more than others.  Null and rare languages share
    one reference.  Null texts count as empty.  A distance is null for texts
    under ``guard_words`` words, whose histograms vary too much by chance.
    Texts never leave their task: only word counts by language and the shares
    of each document are shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    languages = docs.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n"))
    least = LEAST_SHARE * (languages.agg(F.sum("n")).first()[0] or 0)
    known = [r["lang"] for r in languages.where((F.col("n") >= least) & F.col("lang").isNotNull()).collect()]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.when(F.col(lang_col).isin(known), F.concat(F.lit("="), lang_col)).otherwise("").alias("reference"))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    classes = [F.regexp_count("text", F.lit(c)) for c in CLASSES]
    measured = (
        texts.join(F.broadcast(_common_words(texts, n_common)), "reference", "left")
        .select("doc_id", "reference", F.length("text").alias("chars"), F.array(*classes).alias("classes"),
                once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
                once(split_words(F.col("text")), lambda words: F.struct(
                    F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                    repeated_words(words).alias("n_repeat_words"),
                    once(F.transform(words, lambda w: F.lower(w)), lambda lower: F.transform(
                        "common", lambda w: F.size(lower) - F.size(F.array_remove(lower, w)))).alias("common"))).alias("w"))
        .select("doc_id", "reference", "chars", "w.n_words", "w.word_chars", F.get("classes", F.lit(len(CLASSES) - 1)).alias("n_symbols"),
                "n_dup_lines", "w.n_repeat_words",
                F.when(F.col("w.n_words") >= guard_words, F.struct(
                    _shares(F.concat("classes", F.array(F.col("chars") - F.col("w.word_chars"))), F.col("chars")).alias("classes"),
                    _shares(F.col("w.common"), F.col("w.n_words")).alias("words"))).alias("shares"))
        .checkpoint())

    def average(shares: str, size: int) -> Column:
        return F.array(*(F.avg(F.get(shares, F.lit(k))) for k in range(size)))

    usual = measured.groupBy("reference").agg(average("shares.classes", len(CLASSES) + 2).alias("usual_classes"),
                                              average("shares.words", n_common + 1).alias("usual_words"))
    return measured.join(F.broadcast(usual), "reference").select(
        "doc_id", *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        js_distance(F.col("shares.classes"), F.col("usual_classes")).alias("class_distance"),
        js_distance(F.col("shares.words"), F.slice("usual_words", 1, F.size("shares.words"))).alias("word_distance"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  min_words: int = 10, max_repeated: int = 20, guard_words: int = 50,
                  max_class_distance: float = 0.3, max_word_distance: float = 0.4) -> DataFrame:
    """Measures of ``quality_measures`` with two verdicts: ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or
    if over ``max_repeated`` per cent of them lie in repeated windows.  Others
    go if their histogram of character classes or of common words lies too far
    from that of their language; texts under ``guard_words`` words never do.
    """
    measures = quality_measures(docs, id_col, text_col, lang_col, guard_words=guard_words)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    far = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > max_word_distance)
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))
