"""Groups spelling variants: words that differ by one letter, led by the most frequent spelling.

Of two words that are one edit apart, the shorter is cut into two disjoint chunks.
One edit can't touch both, so the longer word still holds one of them, at its old
place or one further on. Very many words share a short chunk, so the same holds once
more for the chunk with the edit: one half of it is still there too. Words therefore
meet in a plain join on three quarters of their letters, and only those that meet are
compared letter by letter.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.components import stored

#: A word is a run of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n): the words of all texts, A-Z in lower case, that are long and frequent enough."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    found = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return found.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _parts(length: Column, grown: int) -> Column:
    """What is left of ``word`` without one quarter: for each half, the half and one of the other half's two quarters.

    The cuts are those of a word with ``length`` letters; the ``grown`` new letters lie in the quarter that is left out.
    """
    word, half = F.col("word"), F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    rest = lambda a, b: F.concat(F.substring(word, F.lit(1), a), F.lit("-"), F.substring(word, b + grown + 1, length))
    return F.inline(F.array(*(F.struct(F.lit(k).alias("part"), rest(a, b).alias("gram")) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))))


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of different words that are one inserted, deleted or replaced letter apart, once.

    ``words`` has ``word`` and ``n``. ``a`` is the shorter word, or the first of two equally long ones.
    """
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), length.alias("size"), _parts(length, 0))
    grams = [words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), (length - k).alias("size"), _parts(length - k, k)) for k in (0, 1)]
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams[0].union(grams[1]), ["size", "part", "gram"])
    return met.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends up. Every round doubles the steps taken, so a few rounds are enough."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        steps = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """For every word the more usual spelling that it is a variant of, if any.

    A word's form is the most frequent of the words one edit away (of equally
    frequent ones the first by code points), if it occurs at least ``factor`` times
    as often. ``factor`` must exceed 1, so that following forms always ends.

    Takes ``text``; other columns are ignored. Returns ``word``, ``form`` (or NULL),
    ``root`` (the last word that following forms leads to; the word itself without a
    form), ``n``, ``n_near`` (number of words one edit away) and ``form_n``. NULL and
    empty texts have no words, repeated rows count each; an empty table gives an
    empty result.
    """
    words = stored(count_words(docs, least_length, least_count), "words")
    pairs = near_words(words)
    sides = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(pairs.select("b", "a", "a_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = sides.groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus") >= factor * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.minus")).alias("form_n")
    )
    rows = stored(rows, "variants")
    roots = _roots(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
