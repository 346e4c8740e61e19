"""Entry points that train a model on the data at `location` and score the records after the training period.

Each saves its model under `models/` in the schema at `target` (a temporary schema by default), scores with the
saved model, and writes the scores and holdout metrics to tables in the same schema.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.layers.access import Layers
from claimbook.models.denial_risk import DenialRiskModel, prepare_claim_examples
from claimbook.models.logistic import evaluate_holdout
from claimbook.models.recovery import RecoveryModel
from claimbook.operators.stacking import union_with_label
from claimbook.scratch import checkpoint_dataframe
from claimbook.sources.schema import Schema, open_schema

HOLDOUT_START = date(2025, 1, 1)

logger = logging.getLogger(__name__)


def recovery_score_model(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train the recovery model on balances closed before `holdout_start`, then score holdout and open balances."""
    layers = Layers(spark, location)
    schema = open_schema(spark, target)
    closed_df = layers.raw("ar_closed")
    is_holdout = F.col("closed_date") >= holdout_start
    model_path = schema.path("models/recovery")
    RecoveryModel.fit(closed_df.where(~is_holdout)).save(spark, model_path)

    input_columns = ["ar_id", "days_outstanding", "balance_amount", "lob", "state"]
    populations = {
        "holdout": closed_df.where(is_holdout).select(*input_columns, "was_collected"),
        "open": layers.balances.select(
            *input_columns, F.lit(None).alias("was_collected")
        ),
    }
    scored_df = RecoveryModel.load(spark, model_path).score(
        union_with_label("population", populations)
    )
    return _store_scores(
        schema,
        "recovery",
        scored_df.select("population", "ar_id", "was_collected", "predicted_score"),
    )


def denial_risk_model(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train the denial risk model on service dates before `holdout_start`, then score claims from that date on."""
    layers = Layers(spark, location)
    schema = open_schema(spark, target)
    df = checkpoint_dataframe(prepare_claim_examples(layers.claims, layers.providers))
    model_path = schema.path("models/denial_risk")
    DenialRiskModel.fit(df, holdout_start).save(spark, model_path)

    scored_df = DenialRiskModel.load(spark, model_path).score(
        df.where(F.col("service_date_dt") >= holdout_start)
    )
    return _store_scores(
        schema, "denial_risk", scored_df.select("claim_id", "was_denied", "denial_risk")
    )


def _store_scores(schema: Schema, model_name: str, scored_df: DataFrame) -> DataFrame:
    """Write the scores, then write and log holdout metrics. The last two columns must be the label and the score."""
    *_, label_col, score_col = scored_df.columns
    scores_table = schema.table(f"{model_name}_scores")
    quality_table = schema.table(f"{model_name}_quality")
    scores_table.replace(scored_df)
    quality_table.replace(evaluate_holdout(scores_table.read(), score_col, label_col))
    logger.info(
        "Holdout quality of the %s model: %s",
        model_name,
        quality_table.read().first().asDict(),
    )
    return scores_table.read()
