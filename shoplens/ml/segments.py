"""Segment products into low and high sellers, and route those with unknown sales to their predicted segment's model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import clip_lower
from shoplens.ml.metrics import HIGH, LOW
from shoplens.ml.samples import LABEL, PREDICTION, Model, TrainingSet
from shoplens.ml.trees import ForestParams, TreeModel, assemble_vectors

# On the ln(1 + units) scale, so a high seller has sold at least seven units.
HIGH_SEGMENT_THRESHOLD = 2.0
SEGMENT_CLASSIFIER_PARAMS = ForestParams(trees=100)


def assign_segment(
    log_sales: Column, high_from: float = HIGH_SEGMENT_THRESHOLD
) -> Column:
    """Return 'high' for log sales of at least `high_from`, 'low' below that, and null if sales are unknown."""
    return F.when(log_sales < high_from, LOW).when(log_sales >= high_from, HIGH)


@dataclass(frozen=True)
class SegmentClassifier:
    """A random forest segment classifier. If trained on an empty dataset, it has no forest and always predicts 'low'."""

    forest: TreeModel | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `p_high`, the estimated probability of being a high seller, and `predicted_segment`."""
        if self.forest is None:
            scored_df = df.withColumn("p_high", F.lit(0.0))
        else:
            scored_df = self.forest.transform(df).withColumnRenamed(
                PREDICTION, "p_high"
            )
        return scored_df.withColumn(
            "predicted_segment", F.when(F.col("p_high") > 0.5, HIGH).otherwise(LOW)
        )


@dataclass(frozen=True)
class SegmentedModel:
    """One regression model per segment, with a classifier (`gate`) that routes each row to one of them."""

    gate: SegmentClassifier
    low: Model
    high: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the predicted segment as `routed_to` and its model's `prediction`, clipped to a minimum of 0."""
        routed_df = self.gate.transform(df).withColumnRenamed(
            "predicted_segment", "routed_to"
        )
        scored_df = self.high.transform(
            self.low.transform(routed_df).withColumnRenamed(PREDICTION, "_if_low")
        )
        routed_prediction = F.when(
            F.col("routed_to") == LOW, F.col("_if_low")
        ).otherwise(F.col(PREDICTION))
        return scored_df.withColumn(
            PREDICTION, clip_lower(routed_prediction, 0.0)
        ).drop("_if_low", "p_high")


def train_segment_classifier(
    samples: TrainingSet,
    params: ForestParams = SEGMENT_CLASSIFIER_PARAMS,
    high_from: float = HIGH_SEGMENT_THRESHOLD,
) -> SegmentClassifier:
    """Train a classifier that predicts each sample's segment from its features.

    With binary labels, squared error ranks splits the same as Gini impurity, and a leaf's mean is its positive rate.
    """
    if not samples.size:
        return SegmentClassifier(None)
    binary_samples = samples.mapped(
        lambda df: df.withColumn(LABEL, (F.col(LABEL) >= high_from).cast("double"))
    )
    return SegmentClassifier(
        params.fit(samples, assemble_vectors(binary_samples, params.rows_per_task))
    )
