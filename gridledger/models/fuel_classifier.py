"""Predict a facility's fuel family from its name, reported quantities and grid connection."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, GJ, MWH, REPORTED_INTENSITY, SCOPE_1, SCOPE_2
from gridledger.functions.text import trim_and_lower
from gridledger.operators.quality import GJ_PER_MWH
from gridledger.storage.scratch import materialize

LABEL_COLUMN = "primary_fuel_family"

# Number of hash buckets. Feature hashing has no vocabulary cutoff, so rare terms are retained.
_NUM_FEATURES = 1 << 16

# Pseudocount per feature. The total must stay small relative to a rare family's term count.
_SMOOTHING = 8 / _NUM_FEATURES


def _extract_terms() -> Column:
    """Build feature terms from a row's name tokens, log-binned quantities and grid connection."""
    output = F.coalesce(MWH, F.col(GJ) / GJ_PER_MWH)
    direct_intensity = F.coalesce(
        F.try_divide(F.coalesce(SCOPE_1, EMISSIONS), F.abs(output)), REPORTED_INTENSITY
    )

    def bucketize(name: str, value: Column, log_base: float) -> Column:
        return F.concat_ws(
            ":", F.lit(name), F.sign(value), F.floor(F.log(log_base, value))
        )

    attribute_terms = F.array(
        bucketize("intensity", direct_intensity, 1.2),
        bucketize("indirect", F.try_divide(SCOPE_2, F.abs(output)), 4.0),
        bucketize("output", output, 3.0),
        F.concat_ws(":", F.lit("connected"), trim_and_lower("grid_connected")),
    )
    name_terms = F.array_distinct(
        F.split(F.coalesce("facility_name_key", F.lit("")), " ")
    )
    return F.concat(attribute_terms, name_terms).alias("terms")


@dataclass(frozen=True)
class FuelClassifier:
    """Naive Bayes fuel classifier. Training is count-based, so it needs no iterative passes."""

    families: tuple[str, ...]
    model: PipelineModel | None

    @classmethod
    def fit(cls, facilities: DataFrame) -> "FuelClassifier":
        """Train on cleaned facility rows with a known fuel."""
        training_df = materialize(facilities.select(LABEL_COLUMN, _extract_terms()))
        families = sorted(
            family
            for (family,) in training_df.select(LABEL_COLUMN).distinct().collect()
        )
        if not families:
            return cls((), None)
        label = (F.array_position(F.lit(families), F.col(LABEL_COLUMN)) - 1).cast(
            "double"
        )
        hasher = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
        )
        pipeline = Pipeline(
            stages=[hasher, NaiveBayes(smoothing=_SMOOTHING, probabilityCol="")]
        )
        return cls(
            tuple(families), pipeline.fit(training_df.withColumn("label", label))
        )

    def predict(self, facilities: DataFrame) -> DataFrame:
        """Add ``predicted_family``, which is null only if the training set was empty."""
        if self.model is None:
            return facilities.withColumn("predicted_family", F.lit(None).cast("string"))
        family = F.get(F.lit(list(self.families)), F.col("prediction").cast("int"))
        predictions = self.model.transform(facilities.select("*", _extract_terms()))
        return predictions.select(*facilities.columns, family.alias("predicted_family"))


def compute_accuracy_by_family(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for each reported fuel family."""
    is_correct = (F.col("predicted_family") == F.col(LABEL_COLUMN)).cast("int")
    return predictions.groupBy(LABEL_COLUMN).agg(
        F.count("*").alias("row_count"), F.avg(is_correct).alias("accuracy")
    )
