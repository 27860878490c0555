"""Counts that describe a text, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.llm.columns import let, split_words

SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of the text are in ``chars``, the inside of a regular expression class."""
    return F.char_length(F.regexp_replace(text, f"[^{chars}]++", "")).cast("long")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more in the text.

    Each window becomes one integer, its hash in the high bits and its position
    in the low ones, so that sorting brings equal windows together.
    """
    def covered(sorted_windows: Column, mask: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(mask)) == 0, F.lit(False))

        marked = F.transform(sorted_windows, lambda v, i: F.when(
            same(v, F.get(sorted_windows, i - 1)) | same(v, F.get(sorted_windows, i + 1)), v.bitwiseAND(mask)))
        places = F.sort_array(F.array_compact(marked))
        gaps = let(places, lambda p: F.transform(
            p, lambda at, i: F.least(F.lit(size).cast("long"), F.coalesce(F.get(p, i + 1) - at, F.lit(size).cast("long")))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def packed(w: Column, mask: Column) -> Column:
        windows = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)])
                              .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
        return F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0))))

    # The mask has a bit for each binary digit of the number of words.
    mask = F.pow(F.lit(2.0), F.char_length(F.bin(F.size(words)))).cast("long") - 1
    return let(mask, lambda m: let(packed(words, m), lambda s: covered(s, m)))


def text_statistics(text: Column) -> Column:
    """A struct of counts: words, their characters, symbols, repeated lines, repeated words and capitals.

    Words lie between ASCII white space. A null or empty text counts as having none.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \t-\r]"))
    return let(split_words(text, "[ \t-\r]"), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"),
        count_chars(text, CAPITALS).alias("n_capitals")))
