"""Group spelling variants: words one letter apart, each led to the far more frequent form it stands for.

The words make two tries, one read forwards and one backwards. Cutting a word
at a place names a node in each: the letters before the cut and those after
it. Two words that differ in one letter meet in the same pair of nodes once
that letter is skipped in both, or skipped in one and squeezed in at the same
cut of the other.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import ascii_lower, split_words
from kassa.session import checkpoint_root

LETTER_RANGES = "A-Za-zÀ-ÿ"
LETTERS = re.compile(f"[{LETTER_RANGES}]+")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. A null text has none.
    """
    words = docs.select(F.explode(split_words(docs[text_col].cast("string"), f"[^{LETTER_RANGES}]")).alias("word"))
    # Spellings with and without capitals come together after they are counted, so letters change once per spelling, not per occurrence.
    return words.groupBy("word").agg(F.count("*").alias("n")).groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def trie_nodes(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the forward and the backward trie node at each cut of a word, from before its first letter to behind its last.

    A node's number is a hash of the letters that lead to it, so every task
    numbers the same node alike without a shared table.
    """
    letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    letters = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    letters ^= letters >> np.uint64(31)
    steps = np.cumprod(np.append(np.uint64(1), np.full(len(letters), 0xD1342543DE82EF95, np.uint64)))
    forward = np.append(np.uint64(0), np.cumsum(letters * steps[:-1]))
    backward = np.append(np.uint64(0), np.cumsum(letters[::-1] * steps[:-1]))[::-1]
    return forward.view(np.int64), np.ascontiguousarray(backward).view(np.int64)


def cuts(word: Column) -> Column:
    """Per word its forward (``head``) and backward (``tail``) nodes at each cut, and for each letter whether it differs from the one before."""
    @F.pandas_udf("head array<long>, tail array<long>, new array<boolean>")
    def of(words: pd.Series) -> pd.DataFrame:
        nodes = [trie_nodes(w) for w in words]
        return pd.DataFrame({"head": [h for h, _ in nodes], "tail": [t for _, t in nodes],
                             "new": [np.array([a != b for a, b in zip(w, "\0" + w)], dtype=bool) for w in words]})

    return of(word)


def near_words(words: DataFrame) -> DataFrame:
    """Each ordered pair of words that differ in exactly one inserted, deleted or replaced letter: ``word``, ``near``, ``near_n``.

    ``words`` has distinct, non-null values of ``word``, and ``n``. A pair of nodes
    is shared by at most one word per letter of the alphabet, so no list grows with the data.
    """
    cut = words.select("word", "n", cuts(F.col("word")).alias("c")).checkpoint()
    # Node pairs around each letter, and at each cut. Leaving out a letter or the equal one before it gives the same word.
    skips = cut.select("word", "n", F.inline(F.transform("c.new", lambda new, i: F.struct(
        F.get("c.head", i).alias("head"), F.get("c.tail", i + 1).alias("tail"), new.alias("new")))))
    splits = cut.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(F.arrays_zip("c.head", "c.tail")).alias("head", "tail"))
    others = skips.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "head", "tail")
    replaced = skips.join(others, ["head", "tail"]).where("word <> near").select("word", "near", "near_n")
    longer = skips.where("new").join(splits, ["head", "tail"]).select("word", "n", "near", "near_n")
    both_ways = F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    # Numbers of different nodes may coincide, so the letters have the last word.
    return replaced.union(longer.select(both_ways)).where(F.levenshtein("word", "near") == 1)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that starts at each word; chains double in reach with each turn."""
    reach = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = reach.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).checkpoint()
        reach = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reach


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """The words of all texts with the more frequent spelling they stand for.

    Words have at least ``min_length`` letters and ``min_count`` occurrences
    (``n``). ``form`` is the near word of largest ``n`` (ties: the first in
    code-point order) if that is at least ``ratio`` times the word's own, else null;
    ``form_n`` is its count, ``n_near`` the number of near words, and
    ``root`` where following the forms ends, the word itself if it has none.
    Null and empty texts add no words; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, text_col).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    far_more = F.col("best.near_n") >= ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", F.when(far_more, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(far_more, F.col("best.near_n")).alias("form_n")).checkpoint()
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
