"""Predict lapse (churn: no purchase within the horizon) of active buyers by logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.analytics.customers import filter_purchases
from starmart.storage.scratch import materialize

ACTIVE_MONTHS = 12
HORIZON_MONTHS = 6
# Round the fitted weights so that scores do not depend on floating-point summation order.
WEIGHT_DIGITS = 6


def build_buyer_features(
    sales: DataFrame, as_of: date, num_training_cutoffs: int
) -> DataFrame:
    """Build point-in-time features for active buyers at ``as_of`` (``lag`` 0) and training cutoffs.

    Features use only purchases before the cutoff. The ``lapsed`` label uses only the prediction
    horizon that starts at the cutoff.
    """
    day = F.col("day")
    cutoff = F.add_months(F.lit(as_of), -HORIZON_MONTHS * F.col("lag"))
    days_since_purchase = F.when(day < cutoff, F.datediff(cutoff, day))
    in_horizon = (day >= cutoff) & (day < F.add_months(cutoff, HORIZON_MONTHS))

    def count_purchase_days(lookback_months: int) -> Column:
        return F.count_if(
            (day >= F.add_months(cutoff, -lookback_months)) & (day < cutoff)
        )

    return (
        filter_purchases(sales)
        .select("cust_id", F.to_date("time_id").alias("day"))
        .distinct()
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(num_training_cutoffs))))
        .groupBy("cust_id", "lag")
        .agg(
            F.min(days_since_purchase).cast("long").alias("recency_days"),
            F.max(days_since_purchase).alias("tenure_days"),
            F.count(days_since_purchase).alias("days_ever"),
            count_purchase_days(ACTIVE_MONTHS).alias("days_active"),
            count_purchase_days(3).alias("days_last_quarter"),
            (F.count_if(in_horizon) == 0).alias("lapsed"),
        )
        .filter(F.col("days_active") > 0)
    )


def lapse_scores(
    sales: DataFrame, as_of: date, num_training_cutoffs: int = 2
) -> DataFrame:
    """Return ``lapse_score`` and the ``lapsed`` label for each buyer in the year before ``as_of``.

    The model is trained only on labels fully observed by ``as_of``, using buyer snapshots at
    ``num_training_cutoffs`` earlier dates spaced one horizon apart. Two cutoffs cover a full year
    of seasonality.
    """
    buyer_features = materialize(
        build_buyer_features(sales, as_of, num_training_cutoffs)
    )
    score = _fit_score_expression(buyer_features.filter(F.col("lag") > 0)).alias(
        "lapse_score"
    )
    return buyer_features.filter(F.col("lag") == 0).select(
        "cust_id", "recency_days", "lapsed", score
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression.

    Falls back to the Laplace-smoothed lapse rate unless both classes are present.
    """
    total_count, lapsed_count = examples.agg(F.count("*"), F.count_if("lapsed")).first()
    if lapsed_count in (0, total_count):
        return F.lit((lapsed_count + 1) / (total_count + 2))
    count_columns = (
        "recency_days",
        "tenure_days",
        "days_ever",
        "days_active",
        "days_last_quarter",
    )
    features = [F.col("recency_days") / 365, *map(F.log1p, count_columns)]
    training_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
    weights = [round(float(weight), WEIGHT_DIGITS) for weight in model.coefficients]
    terms = (weight * feature for weight, feature in zip(weights, features))
    return 1 / (1 + F.exp(-sum(terms, round(model.intercept, WEIGHT_DIGITS))))
