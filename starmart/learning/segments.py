"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.customers import rfm_measures
from starmart.storage.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")
SEEDS = (1, 2, 3)


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM measures and ``segment``, numbered from 0 by ascending spend.

    The measures are log-transformed and standardised so that a few outlier accounts do not each
    form their own cluster. If a fit produces an empty cluster, it is retried with another seed.
    """
    rfm_df = materialize(rfm_measures(sales, as_of))
    log_cols = [F.log1p(F.col(name).cast("double")) for name in MEASURES]
    num_segments = min(num_segments, rfm_df.select(*log_cols).distinct().count())
    if num_segments < 2:
        return rfm_df.withColumn("segment", F.lit(0))

    stats = rfm_df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    for seed in SEEDS:
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=0.005
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            break

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda index: centroids[index][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )
