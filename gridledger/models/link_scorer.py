"""Record linkage model, trained on manual reviews, that scores facility-station matches."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.fuels import fuel_family
from gridledger.functions.names import name_keys
from gridledger.functions.text import trim_and_lower, jaccard_similarity, trigrams
from gridledger.storage.scratch import materialize
from gridledger.vocabulary import OTHER_FUEL, UNKNOWN_FUEL

LABEL = "same_site"

_REGULARIZATION = 0.01
_MAX_ITERATIONS = 30

# Core names shorter than this, such as "rooftop", are far more likely to match by chance.
_DISTINCTIVE_LENGTH = 10

# Round features so that training can run on distinct feature vectors weighted by count.
_FEATURE_DECIMALS = 1

# Number of score bins used to compute ROC AUC.
_SCORE_LEVELS = 1000


def _values_conflict(left: Column, right: Column, *missing_values: str) -> Column:
    """Check whether two values differ and neither is in ``missing_values``."""
    return (left != right) & ~left.isin(*missing_values) & ~right.isin(*missing_values)


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return the Levenshtein similarity, normalized by the length of the longer string."""
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add ``features``, an array of values in [0, 1] comparing a pair's names, states and fuels."""
    core_names = F.col("facility_name_core"), F.col("power_station_name_core")
    ngrams = F.col("facility_trigrams"), F.col("station_trigrams")
    keyed_df = pairs.select(
        "*", *name_keys("facility_name"), *name_keys("power_station_name")
    )
    keyed_df = keyed_df.withColumns(
        {
            "facility_family": fuel_family("primary_fuel"),
            "station_family": fuel_family("fuel_source_s"),
            "facility_trigrams": trigrams(core_names[0]),
            "station_trigrams": trigrams(core_names[1]),
        }
    )
    features = [
        jaccard_similarity(*ngrams),
        F.try_divide(
            F.array_size(F.array_intersect(*ngrams)),
            F.least(*map(F.array_size, ngrams)),
        ),
        _edit_similarity(*core_names),
        _edit_similarity(*[F.substring_index(name, " ", 1) for name in core_names]),
        _values_conflict(
            *[F.regexp_replace(name, r"\D", "") for name in core_names], ""
        ),
        F.greatest(*map(F.length, core_names)) < _DISTINCTIVE_LENGTH,
        _values_conflict(
            trim_and_lower("facility_state"), trim_and_lower("station_state"), ""
        ),
        _values_conflict(
            F.col("facility_family"), F.col("station_family"), UNKNOWN_FUEL, OTHER_FUEL
        ),
    ]
    numeric_features = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    rounded_features = F.array(
        *[F.round(feature, _FEATURE_DECIMALS) for feature in numeric_features]
    )
    return keyed_df.select(*pairs.columns, rounded_features.alias("features"))


@dataclass(frozen=True)
class LinkScorer:
    """Logistic regression on the similarity features of a candidate pair."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, reviews: DataFrame) -> "LinkScorer":
        """Train on labelled reviews. Return a constant scorer unless both classes are present."""
        grouped = _with_features(reviews).groupBy(
            "features", F.col(LABEL).cast("double")
        )
        counts = materialize(grouped.count().toDF("features", "label", "count"))
        labels = {label for (label,) in counts.select("label").distinct().collect()}
        if len(labels) < 2:
            return cls(intercept=sum(2 * label - 1 for label in labels))
        model = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
        ).fit(counts.withColumn("features", array_to_vector("features")))
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability that a pair is the same site) and ``predicted_same``."""
        terms = (
            weight * F.col("features")[index]
            for index, weight in enumerate(self.weights)
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        scored_pairs = _with_features(pairs).select(
            *pairs.columns, score.alias("score")
        )
        return scored_pairs.withColumn("predicted_same", F.col("score") >= 0.5)


def evaluate_link_scores(scored_pairs: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC over the scored pairs that have a label."""
    label = F.col(LABEL)
    score_bin = F.round(F.col("score") * _SCORE_LEVELS).alias("level")
    histogram = (
        scored_pairs.dropna(subset=LABEL)
        .groupBy(score_bin)
        .agg(
            F.count_if(label).alias("same"),
            F.count_if(~label).alias("different"),
            F.count_if(label == F.col("predicted_same")).alias("correct"),
        )
    )

    def accumulate_bin(acc: Column, counts: Column) -> Column:
        concordant_pairs = counts["same"] * (acc["below"] + counts["different"] / 2)
        cumulative_negatives = acc["below"] + counts["different"]
        return F.struct(
            (acc["beaten"] + concordant_pairs).alias("beaten"),
            cumulative_negatives.alias("below"),
        )

    sorted_bins = F.sort_array(F.collect_list(F.struct("level", "same", "different")))
    initial_acc = F.struct(F.lit(0.0).alias("beaten"), F.lit(0.0).alias("below"))
    auc_stats = F.aggregate(sorted_bins, initial_acc, accumulate_bin)
    labelled_count = F.sum("same") + F.sum("different")
    return histogram.select(
        F.coalesce(labelled_count, F.lit(0)).alias("labelled_pairs"),
        F.try_divide(F.sum("correct"), labelled_count).alias("accuracy"),
        F.try_divide(auc_stats["beaten"], auc_stats["below"] * F.sum("same")).alias(
            "area_under_roc"
        ),
    )
