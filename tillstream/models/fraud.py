"""Supervised fraud scoring using logistic regression on binned features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, count_if, expr, lit

from tillstream.functions.times import HOUR, MINUTE
from tillstream.operators.features import UserProfiles, hour_of_day
from tillstream.operators.ordered import OrderedGroups, total
from tillstream.sources.files import StoragePath
from tillstream.sources.scratch import materialize

# Feature name -> (fill value for nulls, bin thresholds).
_FEATURE_BINS = {
    "amount": (50, [5, 20, 100, 300, 600, 1000, 3000]),
    "amount_z": (0, [-2.0, -1.2, 1.2, 2.0]),
    "town_share": (1, [0.05, 0.2, 0.45]),
    "hour": (12, [4.5, 19.5]),
    "count_1h": (0, [0, 1, 2]),
    "since_previous_us": (HOUR, [2 * MINUTE, 15 * MINUTE]),
}

# Assume a 10% fraud rate until the labels include both classes.
_PRIOR_COUNTS = "VALUES (0D, 9L), (1D, 1L) AS prior(label, count)"


def _threshold_indicators() -> Column:
    """Return an array of 0/1 indicators for whether each feature exceeds each of its thresholds."""
    indicators = (
        f"double(coalesce({name}, {default}) > {threshold})"
        for name, (default, thresholds) in _FEATURE_BINS.items()
        for threshold in thresholds
    )
    return expr(f"array({', '.join(indicators)})")


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression model and the user profiles used to compute its features.

    Input rows must have ``paid_us`` and the columns added by
    :func:`~tillstream.operators.features.with_card_velocity`. The maximum feature lookback is one hour.
    """

    regression: LogisticRegressionModel
    habits: UserProfiles

    @classmethod
    def fit(cls, training_df: DataFrame, profiles: UserProfiles) -> FraudModel:
        """Train on rows labeled with ``confirmed_fraud``, which must be among those used to build ``profiles``.

        Binning leaves at most a few thousand distinct examples. They are counted in one pass and the
        optimizer uses the counts as weights, so its cost does not grow with the data. If the labels
        do not include both classes, every payment gets the same prior score.
        """
        binned_df = cls._banded(training_df, profiles, learned_from_these=True)
        counts_df = materialize(
            binned_df.groupBy(
                "indicators", col("confirmed_fraud").cast("double").alias("label")
            ).count()
        )
        if counts_df.select("label").distinct().count() < 2:
            zero_indicators = array_repeat(
                lit(0.0),
                sum(len(thresholds) for _, thresholds in _FEATURE_BINS.values()),
            )
            counts_df = training_df.sparkSession.sql(_PRIOR_COUNTS).withColumn(
                "indicators", zero_indicators
            )
        # Fix the floating-point summation order so that the fit is exactly reproducible.
        counts_df = counts_df.coalesce(1).sortWithinPartitions("indicators", "label")
        estimator = LogisticRegression(
            weightCol="count", regParam=0.005, maxIter=30, tol=1e-4
        )
        return cls(
            estimator.fit(
                counts_df.withColumn("features", array_to_vector("indicators"))
            ),
            profiles,
        )

    @property
    def is_constant(self) -> bool:
        return not self.regression.coefficients.numNonzeros()

    def score(
        self, payments_df: DataFrame, learned_from_these: bool = False
    ) -> DataFrame:
        """Add a ``score`` column with the predicted fraud probability, from 0 to 1."""
        binned_df = self._banded(payments_df, self.habits, learned_from_these)
        scored_df = self.regression.transform(
            binned_df.withColumn("features", array_to_vector("indicators"))
        )
        return scored_df.select(
            *payments_df.columns, vector_to_array(col("probability"))[1].alias("score")
        )

    def save(self, model_dir: StoragePath) -> None:
        self.regression.save(f"{model_dir}/regression")
        for name, profile_df in self.habits._asdict().items():
            model_dir.commit(name, profile_df)

    @classmethod
    def load(cls, model_dir: StoragePath) -> FraudModel:
        profiles = UserProfiles(
            *(
                model_dir.spark.read.parquet(f"{model_dir}/{name}")
                for name in UserProfiles._fields
            )
        )
        return cls(LogisticRegressionModel.load(f"{model_dir}/regression"), profiles)

    @staticmethod
    def _banded(
        payments_df: DataFrame, profiles: UserProfiles, learned_from_these: bool
    ) -> DataFrame:
        features_df = profiles.compare(payments_df, learned_from_these).withColumn(
            "hour", hour_of_day()
        )
        return features_df.withColumn("indicators", _threshold_indicators())


def evaluate_scorers(
    labeled_df: DataFrame, scorers: dict[str, Column], threshold: float = 0.5
) -> DataFrame:
    """Compute each scorer's exact ROC AUC, and its precision and recall at ``threshold``."""
    scores_df = labeled_df.select(
        "confirmed_fraud",
        *(score.cast("double").alias(name) for name, score in scorers.items()),
    )
    histogram_df = materialize(
        scores_df.unpivot("confirmed_fraud", list(scorers), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("confirmed_fraud").alias("frauds"),
            count_if(~col("confirmed_fraud")).alias("others"),
        )
    )
    ranked_df = (
        OrderedGroups.of(histogram_df, ["scorer"], ["score"])
        .before(others_below=total("others"))
        .rows
    )
    true_positives = f"sum(IF(score > {threshold}, frauds, 0))"
    return ranked_df.groupBy("scorer").agg(
        expr("sum(frauds + others) AS verdicts"),
        expr(
            "try_divide(sum(frauds * (others_below + others / 2)), double(sum(frauds)) * sum(others)) AS roc_auc"
        ),
        expr(
            f"try_divide({true_positives}, sum(IF(score > {threshold}, frauds + others, 0))) AS hit_precision"
        ),
        expr(f"try_divide({true_positives}, sum(frauds)) AS hit_recall"),
    )
