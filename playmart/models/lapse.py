"""Predict churn: which of a month's listeners will have no plays in the following month."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.frames import union_with_labels, filter_not_null
from playmart.operators.ranking import with_global_row_number
from playmart.reports.measures import play_count
from playmart.sources.scratch import materialize

_REGULARIZATION = 0.001

# Round the weights so that risk scores don't depend on task completion order.
_WEIGHT_DIGITS = 5


class ChurnForecast(NamedTuple):
    """``risks`` has (user_id, plays, lapsed, risk); ``quality`` has each method's AUC."""

    risks: DataFrame
    quality: DataFrame


def predict_lapse(plays: DataFrame, year: int, month: int) -> ChurnForecast:
    """Score the churn risk of a month's listeners using only data up to the end of that month.

    A logistic regression is trained on earlier months, whose churn labels are known by then. A
    month is excluded from training if the next month has no plays at all, which can happen with
    outlier timestamps. Actual outcomes are used only for ``lapsed`` and to evaluate the model
    against a baseline that ranks users by fewest plays.
    """
    target_month = date(year, month, 1)
    history = materialize(user_months(plays), "user-months")
    observed_months = (
        history.filter(F.col("month") <= target_month)
        .select("month")
        .distinct()
        .collect()
    )
    risk = _fit_churn_model(
        history.filter(
            F.add_months("month", 1).isin([month for (month,) in observed_months])
        )
    )
    risks = history.filter(F.col("month") == target_month).select(
        "user_id", "plays", "lapsed", risk.alias("risk")
    )
    methods = {"model": F.col("risk"), "fewest_plays": -F.col("plays")}
    auc_by_method = {
        name: area_under_roc(risks, score, "lapsed") for name, score in methods.items()
    }
    return ChurnForecast(risks, union_with_labels("method", auc_by_method))


def user_months(plays: DataFrame) -> DataFrame:
    """Compute play count, active days, recency and the churn label per user and active month."""
    day = clock.date_of("event_time")
    monthly_activity = (
        filter_not_null(plays, "ts", "user_id")
        .groupBy("user_id", clock.month_start("event_time").alias("month"))
        .agg(
            play_count(),
            F.count_distinct(day).alias("active_days"),
            F.min(F.datediff(F.last_day(day), day)).alias("idle_days"),
        )
    )
    next_active_month = F.lead("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    return monthly_activity.withColumn(
        "lapsed", ~next_active_month.eqNullSafe(F.add_months("month", 1))
    )


def area_under_roc(df: DataFrame, score: Column, label_col: str) -> DataFrame:
    """Return one row with the exact ``auc``, which is null unless both classes are present.

    Uses the rank-sum statistic. Tied scores get their mean rank, so ties count as half.
    """
    scored = df.select(score.alias("score"), label_col, "user_id")
    ranked = with_global_row_number(scored, ["score", "user_id"], "rank")
    score_groups = ranked.groupBy("score").agg(
        F.count("*").alias("users"),
        F.count_if(label_col).alias("positives"),
        F.avg("rank").alias("rank"),
    )
    num_users = F.sum("users")
    num_positives = F.sum("positives").cast("double")
    u_statistic = (
        F.sum(F.col("positives") * F.col("rank"))
        - num_positives * (num_positives + 1) / 2
    )
    return score_groups.agg(
        F.coalesce(num_users, F.lit(0)).alias("users"),
        F.try_divide(u_statistic, num_positives * (num_users - num_positives)).alias(
            "auc"
        ),
    )


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``user_months`` rows."""
    num_examples, num_churned = train_df.agg(F.count("*"), F.count_if("lapsed")).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))
    features = [F.log1p("plays"), F.log1p("active_days"), F.col("idle_days") / 30]
    model = LogisticRegression(regParam=_REGULARIZATION, family="binomial").fit(
        train_df.select(
            F.col("lapsed").cast("double").alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
    )
    log_odds = F.lit(round(model.intercept, _WEIGHT_DIGITS))
    for feature, weight in zip(features, model.coefficients):
        log_odds += feature * round(float(weight), _WEIGHT_DIGITS)
    return 1 / (1 + F.exp(-log_odds))
