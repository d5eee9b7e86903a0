"""K-means customer clustering on recency, frequency and spend, instead of fixed segment rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillwise.model import Shop
from tillwise.models.fitted import FittedModel
from tillwise.operators.sampling import DEFAULT_SEED
from tillwise.reports import rfm
from tillwise.scratch import materialize, scope
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder

NUM_CLUSTERS = 4


def _build_features() -> dict[str, Column]:
    return {
        "recency": col("recency_days").cast("double"),
        "log_frequency": log1p("frequency"),
        "log_monetary": log1p(greatest("monetary", lit(0))),
    }


def _standardise_features(scaling: Sequence[tuple[str, float, float]]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = {name: (mean, stddev) for name, mean, stddev in scaling}
    return [
        (feature - stats[name][0]) / stats[name][1] if stats[name][1] else lit(0.0)
        for name, feature in _build_features().items()
    ]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    squared_distances = [
        sum(F.pow(x - coord, 2) for x, coord in zip(features, centroid))
        for centroid in centroids
    ]
    distance_array = array(*squared_distances).cast("array<double>")
    return array_position(distance_array, array_min(distance_array)) - 1


def fit_clusters(
    rfm_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = DEFAULT_SEED
) -> FittedModel:
    """Fit k-means on materialized RFM measures, producing ``scaling`` and ``centres`` tables."""
    stat_exprs = (
        struct(lit(name), avg(x), stddev_pop(x))
        for name, x in _build_features().items()
    )
    num_buyers, *scaling = rfm_df.agg(count("*"), *stat_exprs).first()
    centroids = []
    if num_buyers:
        features_df = rfm_df.withColumn(
            "features", array_to_vector(array(*_standardise_features(scaling)))
        )
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(
            features_df
        )
        mean_spend = (
            kmeans.transform(features_df)
            .groupBy("prediction")
            .agg(avg("monetary"))
            .collect()
        )
        unsorted_centroids = kmeans.clusterCenters()
        centroids = [
            unsorted_centroids[cluster].tolist()
            for cluster, _ in sorted(mean_spend, key=lambda row: row[1])
        ]
    spark = rfm_df.sparkSession
    tables = {
        "scaling": create_literal_df(
            spark, scaling, "axis string, mean double, deviation double"
        ),
        "centres": create_literal_df(
            spark, enumerate(centroids), "cluster bigint, centre array<double>"
        ),
    }
    return FittedModel(tables={name: df.coalesce(1) for name, df in tables.items()})


def assign_clusters(model: FittedModel, rfm_df: DataFrame) -> DataFrame:
    """Add the ``cluster`` of the nearest centroid. Clusters are numbered by ascending mean spend."""
    features = _standardise_features(model.tables["scaling"].collect())
    centroids = [centroid for _, centroid in sorted(model.tables["centres"].collect())]
    return rfm_df.withColumn("cluster", _nearest_centroid(features, centroids))


def cluster_buyers(shop: Shop, as_of: date | None, output_dir: str) -> DataFrame:
    """Cluster buyers with all three RFM measures, and publish the model and ``clusters`` table."""
    catalog = TableFolder(shop.spark, output_dir)
    has_all_measures = col("recency_days").isNotNull() & col("monetary").isNotNull()
    with scope(shop.spark):
        rfm_df = materialize(rfm.rfm_measures(shop, as_of).filter(has_all_measures))
        model = fit_clusters(rfm_df).save(catalog)
        return catalog.save("clusters", assign_clusters(model, rfm_df))
