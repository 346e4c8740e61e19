"""Denial risk model: predicts the probability that a payer denies a claim from pre-submission features."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.claims import DENIED, PAID, has_status
from claimbook.models.logistic import SCORE_PLACES, LogisticModel, bucketize, sigmoid
from claimbook.operators.joins import lookup_join
from claimbook.sources.files import Folder
from claimbook.sources.publishing import Publication

_DELAY_BANDS = (7, 15, 30, 45, 60, 90, 120)
_AMOUNT_BANDS = (125, 250, 500, 1_000, 2_500, 10_000)

# Denial rates drift, so claim age at the training cutoff is a feature. Later claims fall in the lowest age bucket.
_AGE_BANDS = (183, 366, 731)

# Shrinks provider effects toward 0; a provider needs about 75 claims for its data to weigh as much as the prior.
_PROVIDER_PRIOR_PRECISION = 5.0


def prepare_claim_examples(claims_df: DataFrame, providers_df: DataFrame) -> DataFrame:
    """Return each claim's model inputs and `was_denied` label, which is null until the claim is paid or denied."""
    examples_df = claims_df.select(
        "claim_id",
        "provider_id",
        "claim_type",
        "lob",
        "billed_amount",
        "service_date_dt",
        "days_to_submit",
        F.when(has_status(DENIED), True)
        .when(has_status(PAID), False)
        .alias("was_denied"),
    )
    return lookup_join(
        examples_df,
        providers_df.select("provider_id", "provider_tier"),
        ["provider_id"],
    )


@dataclass(frozen=True)
class DenialRiskModel:
    """Logistic regression on claim features, plus a per-provider effect.

    Provider cardinality is too high to store the effects as coefficients, so they are kept in a DataFrame. Each is
    one Newton step from 0 on observed minus expected denials, which shrinks low-volume providers toward 0.
    """

    regression: LogisticModel
    provider_effects: DataFrame
    trained_until: date

    @classmethod
    def fit(cls, examples_df: DataFrame, cutoff: date) -> "DenialRiskModel":
        """Fit on the labelled rows from `prepare_claim_examples` with a service date before `cutoff`."""
        train_df = examples_df.where(F.col("service_date_dt") < cutoff)
        features = _build_features(cutoff)
        regression = LogisticModel.fit(train_df, features, F.col("was_denied"))
        labelled_df = train_df.dropna(subset=["provider_id", "was_denied"])
        labelled_df = labelled_df.withColumn(
            "expected", sigmoid(regression.log_odds(features))
        )
        expected = F.col("expected")
        residual_sum = F.sum(F.col("was_denied").cast("int") - expected)
        precision = F.sum(expected * (1 - expected)) + _PROVIDER_PRIOR_PRECISION
        effects_df = labelled_df.groupBy("provider_id").agg(
            (residual_sum / precision).alias("provider_effect")
        )
        return cls(regression, effects_df, cutoff)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "DenialRiskModel":
        """Load the latest model saved at `location`."""
        folder = Publication(spark, location).current_folder()
        cutoff = date.fromisoformat(Folder(spark, folder).read_text("trained_until"))
        return cls(
            LogisticModel.read(spark, folder),
            spark.read.parquet(f"{folder}/provider_effects"),
            cutoff,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to `location`, replacing any previous version."""

        def write_artifacts(folder: str) -> None:
            self.regression.write(spark, folder)
            Folder(spark, folder).write_new_text(
                "trained_until", self.trained_until.isoformat()
            )
            self.provider_effects.write.parquet(f"{folder}/provider_effects")

        Publication(spark, location).replace(write_artifacts)

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add a non-null `denial_risk` between 0 and 1 to the rows from `prepare_claim_examples`."""
        risk = sigmoid(
            self.regression.log_odds(_build_features(self.trained_until))
            + F.zeroifnull("provider_effect")
        )
        joined_df = lookup_join(examples_df, self.provider_effects, ["provider_id"])
        return joined_df.select(
            *examples_df.columns, F.round(risk, SCORE_PLACES).alias("denial_risk")
        )


def _build_features(trained_until: date) -> dict[str, Column]:
    return {
        "type": F.col("claim_type"),
        "lob": F.col("lob"),
        "tier": F.col("provider_tier"),
        "season": F.month("service_date_dt"),
        "age": bucketize(
            F.datediff(F.lit(trained_until), "service_date_dt"), _AGE_BANDS
        ),
        "delay": bucketize(F.col("days_to_submit"), _DELAY_BANDS),
        "size": bucketize(F.col("billed_amount"), _AMOUNT_BANDS),
    }
