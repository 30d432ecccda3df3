"""Models that predict the probability of a recommendation converting into an application."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.times import utc_date
from canvass.operators.conversions import RESPONSE_DAYS, recommendation_lags
from canvass.operators.exclusions import read_applications, read_recommendations
from canvass.operators.selection import best_scores
from canvass.operators.skew import skew_join
from canvass.sources.files import checkpoint_dataframe, resolve_output_folder
from canvass.sources.store import StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables

_log = logging.getLogger(__name__)

# Latest recommendation date whose response window has fully elapsed before the pending run.
LAST_MATURE_LABEL_DATE = date(2024, 6, 17)

FEATURE_COLS = ["already_applied", "person_applied", "person_contacted", "job_applied"]
_LOOKBACK_DAYS = 28


def build_labeled_examples(tables: Tables, end_date: date) -> DataFrame:
    """Label scored pairs first recommended by `end_date` as converted within the response window or not."""
    outcomes_df = recommendation_lags(tables).filter(
        F.col("recommended_on") <= F.lit(end_date)
    )
    return outcomes_df.join(best_scores(tables), PAIR_KEY_COLS).selectExpr(
        *PAIR_KEY_COLS,
        "recommended_on",
        "score",
        f"(lag BETWEEN 0 AND {RESPONSE_DAYS - 1}) IS TRUE AS converted",
    )


def _with_recent_activity(
    df: DataFrame, events_df: DataFrame, key_col: str, prefix: str
) -> DataFrame:
    """Add log1p application and contact counts per `key_col` over each row's lookback window."""
    event_types = ("applied", "contacted")
    lookback_window = (
        f"OVER (PARTITION BY {key_col} ORDER BY unix_date(day) "
        f"RANGE BETWEEN {_LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    counts_df = (
        events_df.select(key_col, "day", "kind")
        .unionByName(df.selectExpr(key_col, "recommended_on AS day", "'asked' AS kind"))
        .groupBy(key_col, "day")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}")
                for kind in ("asked", *event_types)
            )
        )
        .selectExpr(
            key_col,
            "day AS recommended_on",
            "asked",
            *(
                f"log1p(nvl(sum({kind}) {lookback_window}, 0)) AS {prefix}_{kind}"
                for kind in event_types
            ),
        )
    )
    return skew_join(
        df, counts_df.filter("asked > 0").drop("asked"), [key_col, "recommended_on"]
    )


def with_features(df: DataFrame, tables: Tables) -> DataFrame:
    """Add point-in-time `FEATURE_COLS` to scored pairs, using data loaded before `recommended_on`.

    Activity is counted over a fixed lookback window so that the features do not drift upwards as
    the tables grow.
    """
    applied_df = read_applications(tables, "loaded_at").select(
        *PAIR_KEY_COLS, utc_date("loaded_at").alias("day")
    )
    contacted_df = read_recommendations(tables, "recommend_at").toDF(
        *PAIR_KEY_COLS, "day"
    )
    events_df = checkpoint_dataframe(
        applied_df.selectExpr("*", "'applied' AS kind")
        .unionByName(contacted_df.selectExpr("*", "'contacted' AS kind"))
        .distinct()
    )
    first_seen_df = (
        events_df.filter("kind = 'applied'")
        .groupBy(*PAIR_KEY_COLS)
        .agg(F.expr("min(day) AS known_on"))
    )
    activity_df = _with_recent_activity(
        _with_recent_activity(df, events_df, CANDIDATE_ID_COL, "person"),
        events_df,
        JOB_ID_COL,
        "job",
    )
    return activity_df.join(first_seen_df, PAIR_KEY_COLS, "left").selectExpr(
        *(name for name in activity_df.columns if name in (*df.columns, *FEATURE_COLS)),
        "double((known_on < recommended_on) IS TRUE) AS already_applied",
    )


def _fit_pipeline(train_df: DataFrame) -> PipelineModel:
    # Winsorize scores so that a few outliers cannot shrink the score coefficient towards zero.
    lower_bound, upper_bound = train_df.approxQuantile("score", [0.01, 0.99], 0.001)
    clamp_sql = f"SELECT *, greatest({lower_bound}D, least(score, {upper_bound}D)) AS clamped FROM __THIS__"
    stages = [
        SQLTransformer(statement=clamp_sql),
        VectorAssembler(inputCols=["clamped", *FEATURE_COLS], outputCol="features"),
        LogisticRegression(
            regParam=0.001, maxIter=50, tol=1e-4, probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _area_under_roc(predictions_df: DataFrame, score_col: str) -> Column:
    """Return the ROC AUC of `score_col` as an aggregate that is null unless both classes occur."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="label"
    )
    return F.when(F.expr("min(label) < max(label)"), evaluator.evaluate(predictions_df))


def learned_apply_propensity(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    train_before: date = date(2024, 5, 1),
    test_from: date = date(2024, 5, 15),
    test_until: date = LAST_MATURE_LABEL_DATE,
) -> DataFrame:
    """Predict who applies within the response window, to prioritize limited send capacity.

    A logistic regression is saved as `propensity_model` and reloaded to score the test period. That
    period starts one response window after training ends, when every training label is known.
    Evaluation metrics for the model and the raw-score baseline are stored as `propensity_quality`.
    """
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    labeled_df = checkpoint_dataframe(build_labeled_examples(tables, test_until))
    features_df = checkpoint_dataframe(
        with_features(labeled_df, tables).selectExpr("*", "double(converted) AS label")
    )
    train_df = features_df.filter(F.col("recommended_on") < F.lit(train_before))
    test_df = features_df.filter(F.col("recommended_on") >= F.lit(test_from))
    if train_df.isEmpty():
        _log.warning(
            "No scored recommendations before %s; predicting even odds", train_before
        )
        return test_df.selectExpr(*PAIR_KEY_COLS, "converted", "0.5D AS probability")

    model_path = StoredTable(spark, f"{output}/propensity_model").replace_with(
        _fit_pipeline(train_df).save
    )
    model = PipelineModel.load(model_path)
    predictions_df = model.transform(test_df).withColumn(
        "probability", vector_to_array("chances")[1]
    )

    metrics_df = predictions_df.agg(
        F.expr("count(*) AS n_examples"),
        F.expr("avg(label) AS share_converted"),
        F.expr("avg(probability) AS mean_probability"),
        _area_under_roc(predictions_df, "probability").alias("model_auc"),
        _area_under_roc(predictions_df, "score").alias("score_auc"),
    )
    StoredTable(spark, f"{output}/propensity_quality").replace(metrics_df)
    return predictions_df.select(*PAIR_KEY_COLS, "converted", "probability")


def calibrate(scores_df: DataFrame, output: str) -> DataFrame:
    """Add a `probability` for each `score`, using the calibration model saved in `output`."""
    model_path = StoredTable(
        scores_df.sparkSession, f"{output}/calibration_curve"
    ).last_full()
    return IsotonicRegressionModel.load(model_path).transform(scores_df)


def learned_score_calibration(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    until: date = LAST_MATURE_LABEL_DATE,
) -> DataFrame:
    """Fit a monotonic mapping from raw score to conversion probability and save it for `calibrate`.

    Uses isotonic regression. Examples are pre-aggregated by score, and Spark then pools each score
    range independently, so only the curve's breakpoints are collected on a single node.
    """
    output = resolve_output_folder(spark, output)
    score_counts_df = checkpoint_dataframe(
        build_labeled_examples(open_tables(spark, inputs), until)
        .groupBy("score")
        .agg(
            F.expr("count(*) AS n_examples"),
            F.expr("count_if(converted) AS n_converted"),
        )
    )
    if score_counts_df.isEmpty():
        return score_counts_df.selectExpr("*", "double(NULL) AS probability")
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="n_examples",
        predictionCol="probability",
    )
    model = regression.fit(
        score_counts_df.selectExpr("*", "n_converted / n_examples AS rate")
    )
    StoredTable(spark, f"{output}/calibration_curve").replace_with(model.save)
    return calibrate(score_counts_df, output)
