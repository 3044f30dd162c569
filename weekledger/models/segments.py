"""Segment accounts by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.dates import week_start
from weekledger.models.fitting import feature_vector
from weekledger.sources.scratch import materialize

ACCOUNTS_PER_TASK = 250_000
_SEED = 1
_SCALE_DECIMALS = 10


def usage_segments(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster accounts with k-means on job count, active weeks and error rate.

    Counts are log-transformed and all three features are standardised. Segments are numbered
    from 0 in ascending order of their centroid's job count.
    """
    accounts_df = materialize(
        events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_distinct("job_id").alias("jobs"),
            F.count_distinct(week_start("event_date")).alias("active_weeks"),
            (F.count("is_error") / F.count("*")).alias("error_share"),
        )
    )
    account_count = accounts_df.count()
    if not account_count:
        return accounts_df.withColumn("segment", F.lit(0))
    features = [F.log1p("jobs"), F.log1p("active_weeks"), F.col("error_share")]
    features_df = accounts_df.select(
        "*", feature_vector(_standardise_features(accounts_df, features))
    )

    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    partitioned_df = features_df.repartition(
        account_count // ACCOUNTS_PER_TASK + 2, "account_id"
    )
    model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=1e-3).fit(
        partitioned_df.sortWithinPartitions("account_id")
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*accounts_df.columns, segment)


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = []
    for feature, feature_stats in zip(features, stats):
        mean, stddev = (round(value, _SCALE_DECIMALS) for value in feature_stats)
        scaled_features.append((feature - mean) / stddev if stddev else F.lit(0.0))
    return scaled_features
