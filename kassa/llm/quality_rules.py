"""Keep or reject documents by an ordered list of threshold rules learned from labelled text statistics.

Sequential covering: a rule grows one threshold condition at a time on two
thirds of the labelled documents, is pruned on the rest, and what it covers is
set aside before the next rule is learned. The list becomes one conditional
Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.text_statistics import text_statistics
from kassa.session import checkpoint_root

#: What the rules look at: rates made from the counts of ``text_statistics``.
RATES = {
    "chars_per_word": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "symbols_per_word": lambda s: s["n_symbols"] / F.greatest(s["n_words"], F.lit(1)),
    "capitals_per_char": lambda s: s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
    "repeated_lines_per_word": lambda s: s["n_dup_lines"] / F.greatest(s["n_words"], F.lit(1)),
    "repeated_word_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "n_words": lambda s: s["n_words"].cast("double"),
}

#: Labelled rows that one task counts while rules are learned.
ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class Condition:
    """One threshold on one rate; ``above`` means strictly greater, else at most."""

    rate: str
    above: bool
    threshold: float

    def holds(self, rates: Column) -> Column:
        return rates[self.rate] > self.threshold if self.above else rates[self.rate] <= self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def rates_of(statistics: Column) -> Column:
    return F.struct(*[make(statistics).alias(name) for name, make in RATES.items()])


def covers(rule: Rule, rates: Column) -> Column:
    return reduce(lambda a, b: a & b, [c.holds(rates) for c in rule])


def keep_expression(rules: list[Rule], rates: Column) -> Column:
    """False for what a rule of the list covers, first rule first, and true for the rest."""
    return reduce(lambda rest, rule: F.when(covers(rule, rates), False).otherwise(rest), reversed(rules), F.lit(True))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 32,
                min_precision: float = 0.95, min_support: float = 0.002) -> list[Rule]:
    """Rules that cover rejected rows of ``labelled``, which has ``rates`` and the boolean ``reject``.

    All counting runs as Spark aggregations; the driver sees at most two
    counts per rate for each of the ``bins``, and a few more. A rule enters the list if, on the rows kept for pruning,
    at least ``min_precision`` of what it covers is to be rejected and that is
    at least ``min_support`` of all rows. After a rule that fails, the next one
    starts from another condition, or from a stricter threshold.
    """
    total = labelled.count()
    grow, rules, failed = ~F.col("prune"), [], []
    while len(rules) < max_rules:
        uncovered = labelled.where(keep_expression(rules, F.col("rates")))
        thresholds = _thresholds(uncovered, bins)
        if not thresholds:
            break
        counts = _bin_counts(uncovered.where(grow), thresholds)
        rule: Rule = ()
        while not rule:
            grown = _grow(counts, thresholds, max_conditions, failed)
            if not grown:
                return rules
            rule = _prune(uncovered.where(F.col("prune")), grown, min_precision, min_support * total)
            if not rule:
                failed.append(grown[0])
        rules.append(rule)
    return rules


def _thresholds(rows: DataFrame, bins: int) -> dict[str, list[float]]:
    """Per rate the middles between neighbouring quantiles, so that a rule keeps its distance from both sides.

    Rejected and other rows have quantiles of their own: however rare the
    rejected ones are, some thresholds lie among them and at their edge.
    """
    marks = [i / bins for i in range(bins + 1)]
    quantiles = rows.agg(*[F.percentile(F.when(F.col("reject") == wanted, F.col(f"rates.{n}")), marks).alias(f"{n}_{wanted}")
                           for n in RATES for wanted in (True, False)]).first()
    values = {n: sorted({*(quantiles[f"{n}_True"] or ()), *(quantiles[f"{n}_False"] or ())}) for n in RATES}
    return {n: [(a + b) / 2 for a, b in pairwise(v)] for n, v in values.items() if len(v) > 1}


def _as_lax(condition: Condition, failed: Condition) -> bool:
    """Whether the condition covers all that the failed one covers."""
    return (condition.rate, condition.above) == (failed.rate, failed.above) and (
        condition.threshold <= failed.threshold if failed.above else condition.threshold >= failed.threshold)


def _bin_counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> Callable[[Rule], dict[str, dict[int, tuple[int, int]]]]:
    """A function that gives, for what a rule covers, the rejected and the other rows per rate and bin; it counts each rule once."""
    bin_of = [F.struct(F.lit(n).alias("rate"), F.size(F.filter(F.array(*map(F.lit, ts)), lambda t: t < F.col(f"rates.{n}"))).alias("bin"))
              for n, ts in thresholds.items()]  # a value lies above as many thresholds as its bin says

    @cache
    def counts(rule: Rule) -> dict[str, dict[int, tuple[int, int]]]:
        covered = rows.where(covers(rule, F.col("rates"))) if rule else rows
        table: dict[str, dict[int, tuple[int, int]]] = {}
        for r in (covered.select("reject", F.inline(F.array(*bin_of)))
                  .groupBy("rate", "bin").agg(F.count_if("reject").alias("bad"), F.count_if(~F.col("reject")).alias("good")).collect()):
            table.setdefault(r["rate"], {})[r["bin"]] = (r["bad"], r["good"])
        return table

    return counts


def _grow(counts: Callable[[Rule], dict[str, dict[int, tuple[int, int]]]], thresholds: dict[str, list[float]],
          max_conditions: int, failed: list[Condition]) -> Rule:
    """Add the condition with the largest information gain until only rejected rows are covered.

    The first one is none that is as lax as a ``failed`` one.
    """
    rule: Rule = ()
    while len(rule) < max_conditions:
        table = counts(rule)
        any_rate = next(iter(table.values()), {})
        bad, good = (sum(c[i] for c in any_rate.values()) for i in (0, 1))
        if not bad or not good:
            return rule
        best = (0.0, None)
        for name, bins in sorted(table.items()):
            for i, threshold in enumerate(thresholds[name]):
                for above in (True, False):
                    if not rule and any(_as_lax(Condition(name, above, threshold), f) for f in failed):
                        continue
                    b, g = (sum(c[k] for at, c in bins.items() if (at > i) == above) for k in (0, 1))
                    if b:
                        gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        best = max(best, (gain, Condition(name, above, threshold)), key=lambda x: x[0])
        if best[1] is None:
            return rule
        rule += (best[1],)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float, min_covered: float) -> Rule:
    """The beginning of the rule that does best on unseen rows; empty if none is precise enough."""
    if not rule:
        return ()
    counts = rows.agg(*[F.count_if(covers(rule[:n], F.col("rates")) & (F.col("reject") == wanted)).alias(f"n{n}_{wanted}")
                        for n in range(1, len(rule) + 1) for wanted in (True, False)]).first()
    scored = []
    for n in range(1, len(rule) + 1):
        bad, good = counts[f"n{n}_True"], counts[f"n{n}_False"]
        if bad + good >= max(1.0, min_covered / 3) and bad >= min_precision * (bad + good):
            scored.append(((bad - good) / (bad + good), bad, n))
    return rule[:max(scored)[2]] if scored else ()


def learn_from_labels(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
                      id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Rules from the documents that ``labels`` gives a ``quality`` of 0 (reject) or 1.

    At most about ``sample`` labelled documents are used, chosen by a hash of
    their ids. Labels that are null or have no document don't count; a
    document with contradicting labels counts with each. Without labels there
    are no rules, and all documents stay.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("reject"))
    share = min(1.0, sample / max(1, known.count()))
    spot = F.pmod(F.xxhash64("_id"), F.lit(1 << 53))
    chosen = known.where(spot < int(share * (1 << 53))).withColumn("prune", F.pmod(F.xxhash64(F.lit(1), "_id"), F.lit(3)) == 0)
    texts = docs.select(F.col(f"`{id_col}`").alias("_doc"), F.col(f"`{text_col}`").cast("string").alias("_text"))
    measured = (texts.join(chosen, F.col("_doc") == F.col("_id"))
                .select("reject", "prune", text_statistics(F.col("_text")).alias("_counts"))
                .select("reject", "prune", rates_of(F.col("_counts")).alias("rates")).checkpoint())
    # Learning counts these rows dozens of times, and each time every partition writes shuffle files, however few its rows.
    tasks = max(1, math.ceil(measured.count() / ROWS_PER_TASK))
    return learn_rules(measured.coalesce(tasks).checkpoint())


def judge_quality(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add ``statistics``, the text's counts, and ``good``, the verdict of the rule list.

    Null and empty texts have counts of zero and are judged by them. Each row
    is judged on its own; existing columns of the two names are replaced.
    """
    judged = docs.withColumn("statistics", text_statistics(docs[text_col].cast("string")))
    return judged.withColumn("good", keep_expression(rules, rates_of(F.col("statistics"))))
