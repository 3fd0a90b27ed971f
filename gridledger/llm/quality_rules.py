"""Quality rules with adaptive thresholds per language and source.

German words are longer than English ones, and source code has more symbols than news, so one fixed
cutoff is too strict for some documents and too lax for others. Instead, the quartiles of each metric
are estimated per language and source, and a document fails a rule if it is an extreme outlier in its
group. Unlike a percentile cutoff, this removes nothing from a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm import quantile_sketch
from gridledger.llm.corpus import semi_join_ids
from gridledger.llm.text_statistics import text_statistics
from gridledger.primitives.joins import lookup_join
from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage.scratch import materialize

GROUP_COLUMNS = ("lang", "source")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Distance from a quartile to its threshold, in interquartile ranges (Tukey's outer fences).
IQR_MULTIPLIER = 3.0

# Smaller groups fall back to language-level thresholds, then to corpus-level thresholds.
MIN_GROUP_DOCS = 100


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two text statistics.

    High outliers always fail; low outliers fail only if ``two_sided`` is set. ``least_spread`` is a
    floor on the interquartile range. Without it, a metric that is 0 for most documents in a group
    would reject every document with a nonzero value.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.25, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.1),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Evaluate each document against thresholds computed from the input corpus.

    Returns ``doc_id``, ``lang``, ``source``, the text statistics, ``base_failed`` (under 50 words,
    or over half of them repeated), ``failed_rules`` (rule names) and ``kept``.

    Null and empty texts have zero counts, fail the base check and do not affect the thresholds.
    Long texts are not truncated. A null language or source is a regular grouping value. Every row
    is evaluated and counted, including duplicates and rows with a null id. A value equal to its
    threshold passes. Other columns are ignored.
    """
    stats_df = materialize(compute_document_statistics(docs))
    thresholds = compute_thresholds(
        sketch_rules(stats_df, rules), rules, iqr_multiplier, min_group_docs
    )
    return evaluate_rules(stats_df, materialize(thresholds), rules)


def filter_passing_documents(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the documents whose id passed :func:`apply_quality_rules`, preserving all columns."""
    return semi_join_ids(docs, materialize(results_df.filter("kept").select("doc_id")))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return the id, group columns and text statistics of each document."""
    stats_df = docs.select("doc_id", *GROUP_COLUMNS, text_statistics().alias("counts"))
    return stats_df.select("doc_id", *GROUP_COLUMNS, "counts.*")


def sketch_rules(
    stats_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per group and rule. Sketches from multiple batches can be unioned."""
    metrics = F.create_map(
        *[expr for rule in rules for expr in (F.lit(rule.name), rule.value())]
    )
    metrics_df = stats_df.select(
        *GROUP_COLUMNS, F.explode(metrics).alias("rule", "value")
    )
    return quantile_sketch.build_sketches(
        metrics_df, [*GROUP_COLUMNS, "rule"], F.col("value")
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return one row per group, with a ``limits`` map from rule to ``low`` and ``high`` thresholds."""
    sketches = materialize(sketches)
    iqr_floors = [
        F.when(F.col("rule") == rule.name, rule.least_spread) for rule in rules
    ]
    margin = iqr_multiplier * F.greatest(F.col("upper") - F.col("lower"), *iqr_floors)
    low = (F.col("lower") - margin).alias("low")
    high = (F.col("upper") + margin).alias("high")

    groups = sketches.select(*GROUP_COLUMNS, "rule").distinct()
    fallback_levels = {
        "own": GROUP_COLUMNS,
        "language": GROUP_COLUMNS[:1],
        "corpus": (),
    }
    for level, group_cols in fallback_levels.items():
        keys = [*group_cols, "rule"]
        quartiles = quantile_sketch.estimate_quantiles(
            sketches, keys, {"lower": 0.25, "upper": 0.75}
        )
        eligible_df = quartiles.filter(
            F.col("count") >= (min_group_docs if group_cols else 0)
        )
        groups = lookup_join(
            groups, eligible_df.select(*keys, F.struct(low, high).alias(level)), keys
        )
    entries = F.collect_list(F.struct("rule", F.coalesce(*fallback_levels)))
    return groups.groupBy(*GROUP_COLUMNS).agg(
        F.map_from_entries(entries).alias("limits")
    )


def evaluate_rules(
    stats_df: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Check document statistics against their group's thresholds. Rules without thresholds pass."""

    def name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        value = rule.value()
        return F.when(
            (value > bounds["high"]) | ((value < bounds["low"]) & rule.two_sided),
            rule.name,
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    results_df = salted_lookup_join(
        stats_df, thresholds, GROUP_COLUMNS, ["doc_id"]
    ).select(
        *stats_df.columns,
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*map(name_if_failed, rules))).alias("failed_rules"),
    )
    return results_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
