"""Quality classifier: a sparse set of readable rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.labelled import training_sample
from cardsentry.llm.storage import store
from cardsentry.llm.text_statistics import PREFIX, STATISTICS, text_statistics

COLUMNS = [PREFIX + name for name in STATISTICS]
Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of conditions; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        """The score as one column expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(_holds(conditions), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(name) <= at if sign == "<=" else F.col(name) > at
                                       for name, sign, at in conditions])


def tree_rules(forest: RandomForestClassificationModel) -> list[tuple[Condition, ...]]:
    """Every path from a tree's root to one of its branches, once, as the conditions along it."""
    found: dict[tuple[Condition, ...], None] = {}
    for tree in forest.trees:
        path: dict[int, Condition] = {}  # by indentation, which grows with the depth
        for line in tree.toDebugString.splitlines():
            if split := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
                depth = len(split[1])
                path = {d: c for d, c in path.items() if d < depth}
                path[depth] = (COLUMNS[int(split[2])], split[3], float(split[4]))
                found[tuple(sorted(set(path.values())))] = None
    return list(found)


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.002, seed: int = 7) -> RuleModel:
    """Learn a RuleModel from rows with the statistics and `label` (0 or 1).

    Small trees propose the rules and a lasso logistic regression keeps the
    few that matter. Without rows of both labels every text gets one score:
    the share of label 1, or 1 when nothing is labelled.
    """
    seen = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleModel(-30.0 if seen == {0.0} else 30.0, ())
    rows = VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(rows)
    rules = tree_rules(forest)
    fired = sample.select("label", *[_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    fired = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False).fit(fired)
    kept = tuple((float(w), rule) for w, rule in zip(fitted.coefficients, rules) if w)
    return RuleModel(float(fitted.intercept), kept)


def learn_quality(docs: DataFrame, labels: DataFrame, held_out: Column, train_rows: int = 20_000) -> RuleModel:
    """Fit rules on at most `train_rows` labelled documents for which `held_out` is false.

    labels: doc_id, quality (1 good, 0 bad; others are ignored). The rules see
    nothing but statistics of the text.
    """
    sample = docs.select("doc_id", "text").join(training_sample(labels, "quality", held_out, train_rows), "doc_id")
    return fit_rules(store(text_statistics(sample, ["label"]), "quality-sample"))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add `score` to every row: from 0 to 1, higher for better text.

    Null and empty texts are scored by their zero statistics like others, and
    repeated rows get a score each.
    """
    return text_statistics(docs, docs.columns).withColumn("score", model.score()).select(*docs.columns, "score")


def keep_good_texts(docs: DataFrame, model: RuleModel, least: float) -> DataFrame:
    """The documents that score `least` or more, with all their columns, whatever their names."""
    return text_statistics(docs, docs.columns).where(model.score() >= least).select(*docs.columns)
