"""Logistic regression on bucketized features, with holdout evaluation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbook.scratch import checkpoint_dataframe
from claimbook.sources.files import Folder

SCORE_PLACES = 4

_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one log-odds weight per `feature=value` term, kept human-readable for review."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> "LogisticModel":
        """Fit a binary classifier on the rows with a non-null `label`, treating all features as categorical.

        Rows with identical features and label are pre-aggregated into one weighted row. The fit is equivalent,
        but the input is scanned once and the training set is bounded by the number of distinct combinations.
        """
        agg_df = (
            df.where(label.isNotNull())
            .groupBy(
                *[value.alias(name) for name, value in features.items()],
                label.cast("long").alias("label"),
            )
            .count()
            .select(
                _feature_terms({name: F.col(name) for name in features}).alias("terms"),
                "label",
                "count",
            )
        )
        # Add one featureless pseudo-observation per class so the fit is defined even if a class is missing.
        prior_df = df.sparkSession.range(2, numPartitions=1).select(
            F.array(), "id", F.lit(1)
        )
        # A deterministic row order makes the floating-point sums, and therefore the scores, reproducible.
        train_df = checkpoint_dataframe(
            agg_df.union(prior_df)
            .repartition("terms")
            .sortWithinPartitions("terms", "label")
        )

        # Every observed feature value gets its own weight, with no minimum frequency.
        vocabulary = sorted(
            term for (term,) in train_df.select(F.explode("terms")).distinct().collect()
        )
        if not vocabulary:
            return cls(0.0, {})
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features"
        )
        regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        model = regression.fit(vectorizer.transform(train_df))
        return cls(
            model.intercept,
            dict(zip(vocabulary, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Read a model from `folder`."""
        return cls(**json.loads(Folder(spark, folder).read_text(_WEIGHTS_FILE)))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model to `folder`, which must not already contain one."""
        Folder(spark, folder).write_new_text(
            _WEIGHTS_FILE, json.dumps(asdict(self), indent=1, sort_keys=True)
        )

    def log_odds(self, features: Mapping[str, Column]) -> Column:
        """Return each row's log odds. Values without a weight, such as those unseen in training, contribute 0."""
        logit = F.lit(self.intercept)
        for name, value in features.items():
            prefix = f"{name}="
            coefs = {
                term.removeprefix(prefix): self.weights[term]
                for term in self.weights
                if term.startswith(prefix)
            }
            coef_map = F.from_json(F.lit(json.dumps(coefs)), "map<string,double>")
            logit += F.zeroifnull(F.try_element_at(coef_map, _to_string(value)))
        return logit


def bucketize(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the label of the bucket containing `value`, or null for null input. Upper bounds are inclusive."""
    bucket = F.when(value > upper_bounds[-1], f"above {upper_bounds[-1]}")
    for bound in upper_bounds:
        bucket = bucket.when(value <= bound, f"up to {bound}")
    return bucket


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def evaluate_holdout(scored_df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the count, positive rate, mean score and ROC AUC of the labelled rows.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.
    It is computed from counts per score; rounding to `SCORE_PLACES` keeps the number of distinct scores small.
    """
    n_pos = F.col("true_rows")
    n_neg = F.col("false_rows")
    score_counts_df = scored_df.groupBy(score_col).agg(
        F.count_if(label_col).alias("true_rows"),
        F.count_if(~F.col(label_col)).alias("false_rows"),
    )
    n_neg_below = F.sum(n_neg).over(Window.orderBy(score_col)) - n_neg / 2
    n_labelled = F.sum(n_pos + n_neg)
    return score_counts_df.withColumn("outscored", n_neg_below).agg(
        F.zeroifnull(n_labelled).alias("labelled_rows"),
        F.try_divide(F.sum(n_pos), n_labelled).alias("observed_share"),
        F.try_divide(F.sum((n_pos + n_neg) * F.col(score_col)), n_labelled).alias(
            "mean_score"
        ),
        F.try_divide(
            F.sum(n_pos * F.col("outscored")),
            F.sum(n_pos).cast("double") * F.sum(n_neg),
        ).alias("roc_area"),
    )


def _to_string(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("(null)"))


def _feature_terms(features: Mapping[str, Column]) -> Column:
    return F.array(
        [
            F.concat(F.lit(f"{name}="), _to_string(value))
            for name, value in features.items()
        ]
    )
