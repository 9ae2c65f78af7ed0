"""Score document quality with a small set of interpretable rules over text statistics.

Rules are fitted on a bounded sample and compiled into one column expression. Scoring a corpus is a
single scan with no shuffle or Python UDFs.
"""

import json
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.batches import text_or_empty, with_expensive_columns
from pipmill.llm.rules import Condition, Rule, fit_rules

# Character classes whose frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": "[0-9]",
    "symbols": r"[#$%&*+/<=>@\[\\\]^_`{|}~]",
    "stops": "[.,;:]",
    "exclamations": "[!?]",
}


@dataclass(frozen=True)
class QualityModel:
    """Rule ensemble whose log-odds of good quality are ``intercept`` plus matching rule weights."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, given the struct added by ``with_statistics``."""
        terms = [F.lit(self.intercept)]
        for rule in self.rules:
            predicates = [
                (statistics[c.feature] > c.threshold) == c.above
                for c in rule.conditions
            ]
            terms.append(
                F.when(reduce(operator.and_, predicates), rule.weight).otherwise(0.0)
            )
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        rules = (
            Rule(tuple(map(Condition._make, path)), weight)
            for path, weight in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct of language-agnostic text features.

    Null text is treated as empty. Denominators are clamped to at least 1, so 0/0 evaluates to 0.
    """
    text = F.col("statistics")
    parse_expr = F.struct(
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.length(text).alias("chars"),
        *[
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in _CHARACTER_CLASSES.items()
        ],
    )
    parsed = F.col("statistics")
    n_chars = parsed["chars"]
    n_words = F.size(parsed["words"])
    n_lines = F.size(parsed["lines"])

    def safe_divide(count: Column, total: Column) -> Column:
        return count / F.greatest(total, F.lit(1))

    features_expr = F.struct(
        n_words.cast("double").alias("n_words"),
        safe_divide(n_chars, n_words).alias("chars_per_word"),
        safe_divide(n_words, n_lines).alias("words_per_line"),
        safe_divide(F.size(F.array_distinct(parsed["words"])), n_words).alias(
            "distinct_word_share"
        ),
        safe_divide(F.size(F.array_distinct(parsed["lines"])), n_lines).alias(
            "distinct_line_share"
        ),
        safe_divide(parsed["capitals"], n_chars).alias("capital_share"),
        safe_divide(parsed["digits"], n_chars).alias("digit_share"),
        safe_divide(parsed["symbols"], n_chars).alias("symbol_share"),
        safe_divide(parsed["stops"], n_words).alias("stops_per_word"),
        safe_divide(parsed["exclamations"], n_words).alias("exclamations_per_word"),
    )
    for expr in (text_or_empty(), parse_expr, features_expr):
        docs = with_expensive_columns(docs, statistics=expr)
    return docs


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    depth: int = 3,
    penalty: float = 0.001,
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) using only text features.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. This bounds
    both the broadcast size and the memory needed for fitting. Labels that are null or neither 0 nor
    1 are ignored, as are ids with conflicting labels. Duplicate rows count once. With no training
    examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_statistics(labelled_docs)
        .select("doc_id", "label", "statistics.*")
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    intercept, rules = fit_rules(
        features, sample["label"].to_numpy(), n_trees, depth, penalty
    )
    return QualityModel(intercept, tuple(rules))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add full-text ``statistics``, a ``score`` from 0 to 1, and a ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null text is scored as
    empty, and each row is scored independently.
    """
    scored = with_statistics(docs).withColumn("score", model.score(F.col("statistics")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree, keeping the expression shallow even with many rules."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
