"""Similar texts, hard negatives and spelling variants against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassa.llm import hard_negatives, jaccard, spelling

WORDS = "the of river stone über naïve and light 日本 go ran far Sun moon".split()
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> frozenset:
    words = [w for w in re.split("[ \t-\r]+", (text or "").translate(LOWER)) if w]
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def smallest_reachable(nodes, linked) -> dict:
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and find(a) != find(b) and linked(a, b):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups_are_those_of_all_pairs(spark, size, percent):
    rng = random.Random(percent)
    texts: list[str | None] = [None, "", " \n ", "a", "A", "a b", "very " * 9000, " " * 50_000 + "far", "over\x1cthere"]
    for _ in range(12):  # families of edited copies, so that some links only hold between edited ones
        words = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(20, 150))]
        for _ in range(10):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    want = smallest_reachable(list(sets), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([*rows, rows[12], rows[12], (None, texts[12], "x", "x"), (None, "alone here now", "x", "x")], "doc_id long, text string, node string, digest string").repartition(5)
    got = jaccard.similar_groups(docs, size, percent).collect()
    assert len(got) == len(rows) + 4
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {
        *[(i, len(sets[i]), want[i]) for i in sets], (None, len(sets[12]), want[12]), (None, max(1, 3 - size + 1), None)}
    assert jaccard.similar_groups(docs.limit(0), size, percent).isEmpty()


def best_first(scores, ids, allowed, count):
    return sorted((i for i in range(len(ids)) if allowed(i)), key=lambda i: (-scores[i], ids[i]))[:count]


def test_hard_negatives_are_those_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_PROBES", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i % 5), (centres[i % 6] * rng.choice([1, 1, 4]) + rng.normal(size=8) * 0.2).tolist()) for i in range(300)]
    rows += [(300 + i, int(i % 5), rows[i][2]) for i in range(40)]  # ties
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None] * 8), (903, 1, [float("nan")] * 8), (904, 1, [float("inf")] * 8), (905, 2, [0.0] * 8), (None, 1, rows[0][2])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("block", F.lit("clash"))
    used = [*rows, odd[5]]
    ids, labels = [r[0] for r in used], [r[1] for r in used]
    table = np.floor(256 * np.array([r[2] for r in used])).astype(int)
    want = set()
    for a in [i for i, n in enumerate(ids) if n % 20 == 0]:
        scores = table @ table[a]
        for p in best_first(scores, ids, lambda i: labels[i] == labels[a] and i != a, 5):
            fits = best_first(scores, ids, lambda i: labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p], 5)
            want |= {(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(fits)}
    got = hard_negatives.hard_negatives(vectors, F.col("id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("id") % 20 == 0).isEmpty()


def test_spelling_variants_are_those_of_all_edits(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    counts = Counter({w: rng.choice([5, 30, 200]) for w in stems})
    for w in stems:
        for _ in range(3):
            i = rng.randrange(len(w))
            counts[rng.choice([w[:i] + w[i + 1:], w[:i] + "b" + w[i:], w[:i] + "À" + w[i + 1:]])] += rng.choice([1, 5, 30])
    words = [w for w, n in counts.items() for _ in range(n)] + ["x" * 3000] * 6
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 100]).replace("a", rng.choice("aA")) for i in range(0, len(words), 100)]
    docs = spark.createDataFrame([*[(t, "x") for t in texts], (None, "x"), ("", "x"), ("12 日本", "x")], "text string, word string").repartition(4)
    known = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    forms = {}
    for w, n in known.items():
        others = sorted((v for v in known if near(w, v)), key=lambda v: (-known[v], v))
        best = others[0] if others and known[others[0]] >= 5 * n else None
        forms[w] = best, n, len(others), known.get(best)

    def root(w: str) -> str:
        return root(forms[w][0]) if forms[w][0] else w

    got = spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert {tuple(r) for r in got} == {(w, f, root(w), n, k, fn) for w, (f, n, k, fn) in forms.items()} and len(got) == len(forms)
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()


def test_words_are_counted_without_copies_of_the_texts_in_python(spark, capsys):
    docs = spark.createDataFrame([("Été été, ÀB àb aB",), (None,), ("12",)], "text string")
    counts = spelling.word_counts(docs)
    counts.explain()
    assert not any(step in capsys.readouterr().out for step in ("InArrow", "InPandas", "EvalPython"))
    assert {tuple(r) for r in counts.collect()} == {("Été", 1), ("été", 1), ("Àb", 1), ("àb", 1), ("ab", 1)}
