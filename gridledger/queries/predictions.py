"""Prediction queries that train a model and evaluate it on a holdout set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, MWH
from gridledger.models.emissions_estimator import (
    EmissionsEstimator,
    compute_median_relative_error,
)
from gridledger.models.fuel_classifier import (
    LABEL_COLUMN,
    FuelClassifier,
    compute_accuracy_by_family,
)
from gridledger.models.link_scorer import LABEL, LinkScorer, evaluate_link_scores
from gridledger.plans.ledger import Ledger
from gridledger.plans.reports import write_report
from gridledger.sources.tables import read_table
from gridledger.storage.workspace import Workspace
from gridledger.vocabulary import UNKNOWN_FUEL

IMPUTE = "impute"
HOLDOUT = "holdout"

REVIEW_HOLDOUT_START = datetime(2026, 5, 1, tzinfo=UTC)

# Hold out an entire state so that no facility leaks between the training and evaluation sets.
HOLDOUT_STATE = "QLD"


def match_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier reviews and predict the match probability of later or unlabeled pairs."""
    reviews = read_table(spark, data_dir, "match_reviews")
    workspace = Workspace.temporary(spark)
    is_training = F.isnotnull(LABEL) & (F.col("reviewed_at") < REVIEW_HOLDOUT_START)
    scored = LinkScorer.fit(reviews.filter(is_training)).score(
        reviews.filter(~is_training)
    )
    scores = workspace.table("link_scores").replace(
        scored.select("review_id", "score", "predicted_same", LABEL)
    )
    write_report(workspace, "link_score_quality", evaluate_link_scores(scores))
    return scores.drop(LABEL)


def fuel_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fuel family for rows with an unknown fuel and rows in the holdout state."""
    facilities = Ledger(spark, data_dir).facilities
    workspace = Workspace.temporary(spark)
    role = F.when(F.col(LABEL_COLUMN) == UNKNOWN_FUEL, IMPUTE)
    with_role = facilities.withColumn(
        "role", role.when(F.col("state") == HOLDOUT_STATE, HOLDOUT)
    )
    classifier = FuelClassifier.fit(with_role.filter(F.isnull("role")))
    predictions = classifier.predict(with_role.filter(F.isnotnull("role")))
    saved_predictions = workspace.table("predicted_fuels").replace(
        predictions.select("report_id", "role", "predicted_family", LABEL_COLUMN)
    )
    holdout = saved_predictions.filter(F.col("role") == HOLDOUT)
    write_report(
        workspace, "fuel_prediction_accuracy", compute_accuracy_by_family(holdout)
    )
    return saved_predictions.drop(LABEL_COLUMN)


def emissions_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate emissions for rows with generation that report none or are in the last period."""
    ledger = Ledger(spark, data_dir)
    workspace = Workspace.temporary(spark)
    is_last_period = F.col("reporting_year_end") == ledger.years.end_year
    role = F.when(F.isnull(EMISSIONS), IMPUTE).when(is_last_period, HOLDOUT)
    with_role = ledger.facilities.withColumn("role", role)
    estimator = EmissionsEstimator.fit(with_role.filter(~is_last_period))
    predictions = estimator.predict(
        with_role.filter((F.col(MWH) > 0) & F.isnotnull("role"))
    )
    saved_predictions = workspace.table("estimated_emissions").replace(
        predictions.select("report_id", "role", "predicted_emissions", EMISSIONS)
    )
    holdout = saved_predictions.filter(F.col("role") == HOLDOUT)
    write_report(
        workspace, "emissions_estimate_error", compute_median_relative_error(holdout)
    )
    return saved_predictions.drop(EMISSIONS)
