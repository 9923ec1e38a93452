"""Predict product categories from names and descriptions.

Uses complement naive Bayes (Rennie, Shih, Teevan and Karger, 2003), which is robust to class
imbalance, such as that between a real category and its rare misspellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import tokenize_words
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

NUM_FOLDS = 10


def _out_of_fold_sums(value: Column) -> Column:
    """Return an array with one entry per fold: the sum of ``value`` over all other folds."""
    folds = range(NUM_FOLDS)
    return F.array(
        *(F.sum(F.when(F.col("fold") != fold, value).otherwise(0)) for fold in folds)
    )


def impute_categories(products: DataFrame) -> DataFrame:
    """Return each product's original, predicted and filled category, imputing only null labels.

    Products are hashed into folds by id and predicted out of fold. This prevents label leakage, so
    agreement with the original labels is a fair measure of accuracy. Products with no in-vocabulary
    tokens fall back to the majority class.
    """
    category = F.col("prod_category")
    fold = F.pmod(F.xxhash64("prod_id"), NUM_FOLDS).cast("int").alias("fold")
    documents = products.select("prod_id", category, fold, "prod_name", "prod_desc")

    by_category = documents.filter(category.isNotNull()).groupBy(category)
    class_counts = by_category.agg(_out_of_fold_sums(F.lit(1)).alias("products"))
    # One row per fold, so it is small enough to broadcast.
    majority_class = (
        class_counts.select(
            category, F.posexplode("products").alias("fold", "products")
        )
        .filter(F.col("products") > 0)
        .groupBy("fold")
        .agg(F.max(F.struct("products", category)).alias("commonest"))
    )
    top_scores = (
        _score_categories(documents)
        .groupBy("prod_id")
        .agg(F.max(F.struct("score", category)).alias("best"))
    )
    prediction = F.coalesce("best.prod_category", "commonest.prod_category")
    return (
        documents.join(top_scores, "prod_id", "left")
        .join(F.broadcast(majority_class), "fold", "left")
        .select(
            "prod_id",
            category,
            prediction.alias("predicted_category"),
            F.coalesce(category, prediction).alias("filled_category"),
        )
    )


def _score_categories(documents: DataFrame) -> DataFrame:
    """Score each product against every category it shares a token with."""
    tokenized = documents.withColumn(
        "words", tokenize_words(F.concat_ws(" ", "prod_name", "prod_desc"))
    )
    doc_length = F.size("words").alias("length")
    token = F.explode_outer("words").alias("word")
    tokens = materialize(
        tokenized.select("prod_id", "prod_category", "fold", doc_length, token)
    )
    tokens = tokens.dropna(subset="word")
    weight = F.col("weights")[F.col("fold")]
    penalty = F.col("costs")[F.col("fold")]
    # Sum as decimals so that the prediction is deterministic regardless of row order.
    score = F.sum(weight.cast("decimal(8,6)")) - F.max(penalty * F.col("length"))
    return (
        lookup_join(
            tokens.drop("prod_category"),
            materialize(_fit_model(tokens)),
            "word",
            "inner",
        )
        .filter(weight > 0)
        .groupBy("prod_id", "prod_category")
        .agg(score.alias("score"))
    )


def _fit_model(tokens: DataFrame) -> DataFrame:
    """Compute token ``weights`` and category ``costs`` for each observed token-category pair.

    Tokens that are rarer outside a category get higher weights, and larger categories get a higher
    per-token penalty. Both arrays hold one value per fold, so the same aggregations fit all folds.
    """
    vocab_size = tokens.select(F.count_distinct("word")).scalar()
    labelled = tokens.dropna(subset="prod_category")
    fold_counts = _out_of_fold_sums(F.lit(1))

    def log_ratio(
        total_counts: Column | str, class_counts: str, smoothing: Column | int
    ) -> Column:
        return F.zip_with(
            total_counts, class_counts, lambda n, k: F.log1p(k / (n - k + smoothing))
        )

    class_totals = labelled.groupBy("prod_category").agg(fold_counts.alias("within"))
    class_totals = class_totals.withColumns(
        {"overall": labelled.select(fold_counts).scalar(), "vocabulary": vocab_size}
    )
    penalties = log_ratio("overall", "within", F.col("vocabulary")).alias("costs")
    token_counts = labelled.groupBy("word", "prod_category").agg(
        fold_counts.alias("within")
    )
    weights = token_counts.join(
        labelled.groupBy("word").agg(fold_counts.alias("overall")), "word"
    ).select(
        "word", "prod_category", log_ratio("overall", "within", 1).alias("weights")
    )
    return lookup_join(
        weights,
        class_totals.select("prod_category", penalties),
        "prod_category",
        keys_like=tokens,
    )
