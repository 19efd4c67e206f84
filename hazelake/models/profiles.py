"""Cluster locations by the level and shape of their daily PM2.5 profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, floor, lit, log1p, when

from hazelake.config import PM25
from hazelake.models.training import build_vector_assembler
from hazelake.schemas import INT
from hazelake.sources.scratch import checkpoint
from hazelake.star import Star

_HOURS_PER_DAYPART = 4

# One column for each of the six dayparts, starting at local midnight.
DAYPART_COLUMNS = tuple(f"b{daypart}" for daypart in range(24 // _HOURS_PER_DAYPART))


def daily_profiles(star: Star) -> DataFrame:
    """Return the mean of ln(1 + PM2.5) per daypart for outdoor locations with data in all six."""
    daypart = floor(col("local_hour") / _HOURS_PER_DAYPART)
    daypart_means = [
        avg(when(daypart == i, log1p("value_ug_m3"))).alias(name)
        for i, name in enumerate(DAYPART_COLUMNS)
    ]
    profiles_df = (
        star.facts(PM25)
        .filter("value_ug_m3 >= 0")
        .groupBy("location_key")
        .agg(*daypart_means)
    )
    outdoor_df = profiles_df.dropna().join(star.outdoor_locations(), "location_key")
    return outdoor_df.select("location_id", *DAYPART_COLUMNS)


def cluster_daily_profiles(
    profiles_df: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster`` label, numbered from 0 in ascending order of pollution."""
    vectors_df = build_vector_assembler(DAYPART_COLUMNS).transform(
        checkpoint(profiles_df)
    )
    if vectors_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(None).cast(INT))
    kmeans = KMeans(
        k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=100, tol=1e-3
    )
    model = kmeans.fit(vectors_df)
    sort_keys = [
        (centroid.sum(), i) for i, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(sort_keys).index(key) for key in sort_keys])
    cluster = cluster_ranks[col("prediction")].alias("cluster")
    return model.transform(vectors_df).select(*profiles_df.columns, cluster)
