"""Name the language of a text: first its family, then the language within it.

All deciders are linear support vector machines on hashed byte trigrams. One
set tells the families apart; within a family one machine per pair of
languages votes, so close relatives are told apart by what differs between
them alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indic": "bn gu hi mr ne pa si ur",
}
UNDETERMINED = "und"
WIDTH = 4096
#: ASCII letters in lower case and bytes beyond ASCII as they are; every other byte becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's byte trigrams, hashed to ``WIDTH`` places."""
    raw = f" {text} ".encode("utf-8", "replace").translate(LETTERS)
    total = np.zeros(WIDTH)
    for at in range(0, len(raw) - 2, 1 << 20):
        b = np.frombuffer(raw[at:at + (1 << 20) + 2], dtype=np.uint8).astype(np.uint32)
        mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        total += np.bincount(mixed >> np.uint32(20), minlength=WIDTH)
    total[int(np.uint32(0x202020 * 2654435761 & 0xFFFFFFFF) >> 20)] = 0  # runs of spaces say nothing
    return np.sqrt(total / max(1.0, total.sum())).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights, the last one the bias, that separate the positive rows by the squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):  # Nesterov's accelerated gradient; rows have length sqrt(2) at most
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (share * y * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def has_letter(text: str | None) -> bool:
    """Whether there is anything to tell a language by."""
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageModel:
    """Machines by the pair of labels that they tell apart: families, or languages of one family."""

    families: dict[str, list[str]]
    pairs: dict[tuple[str, str], np.ndarray]

    def choose(self, labels: list[str], x: np.ndarray) -> tuple[str, float]:
        """The label that wins most of its duels, and how surely it wins the closest, from 0 to 1."""
        margins = defaultdict(list)
        for a, b in combinations(labels, 2):
            w = self.pairs[a, b]
            margin = float(x @ w[:-1] + w[-1])
            margins[a].append(margin)
            margins[b].append(-margin)
        best = max(labels, key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
        return best, min((1 / (1 + np.exp(-4 * m)) for m in margins[best]), default=1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self.choose(sorted(self.families), x)
        language, surer = self.choose(self.families[family], x)
        return language, sure * surer


def fit_languages(labelled: DataFrame, per_language: int = 400, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from ``labelled`` texts: of each language up to ``per_language`` distinct ones, those with the smallest hashes.

    Null languages and texts are passed over; without any labelled row every
    prediction is undetermined.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    distinct = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not distinct:
        return LanguageModel({}, {})
    # Up to these hashes lie somewhat more texts than wanted, so that only those are compared and ranked.
    limits = {n: min((1 << 63) - 1, (2 * per_language + 50 << 64) // max(1, d) - (1 << 63)) for n, d in distinct.items()}
    limit = F.element_at(F.create_map(*[F.lit(v) for pair in limits.items() for v in pair]), F.col("lang"))
    by_hash = Window.partitionBy("lang").orderBy("hash", "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [features(t).tobytes() for t in batch["text"]]})

    sample = (rows.withColumn("hash", F.xxhash64("text")).where(F.col("hash") <= limit).distinct()
              .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= per_language)
              .select("lang", "text").mapInPandas(describe, "lang string, x binary").toPandas())
    langs, x = sample["lang"].to_numpy(), np.array([np.frombuffer(v, dtype=np.float32) for v in sample["x"]])
    known = {n: family for family, names in FAMILIES.items() for n in names.split()}
    families: dict[str, list[str]] = defaultdict(list)
    for lang in sorted(set(langs)):
        families[known.get(lang, lang)].append(lang)
    family_of = np.array([known.get(n, n) for n in langs])
    pairs = {}
    for labels, names in [(family_of, sorted(families)), *[(langs, members) for members in families.values()]]:
        for a, b in combinations(names, 2):
            chosen = (labels == a) | (labels == b)
            pairs[a, b] = fit_machine(x[chosen], labels[chosen] == a)
    return LanguageModel(dict(families), pairs)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) of the whole text; ``und`` and 0 for null or without a letter."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def with_letters(text: Column) -> Column:
    """Whether the text has a letter; false for null."""

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letter(t) for t in texts], dtype=bool)

    return check(text)
