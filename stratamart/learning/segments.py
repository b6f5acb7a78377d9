"""Segment customers with k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stratamart.frames import create_local_df
from stratamart.schemas import DOUBLE, INT, columns
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse

RFM_FEATURES = ("recency_days", "purchase_days", "total_spend")
_VECTOR_TYPE = ArrayType(DOUBLE)
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def get_segment_model_table(warehouse: Warehouse) -> Table:
    """Return the model table: one row per segment, with its centroid and the log1p features' means and stddevs."""
    schema = columns(
        segment=INT, centre=_VECTOR_TYPE, means=_VECTOR_TYPE, spreads=_VECTOR_TYPE
    )
    return warehouse.table("models/customer_segments", schema)


def train_segments(
    warehouse: Warehouse, rfm_df: DataFrame, n_segments: int = 5, seed: int = 0
) -> None:
    """Fit and save the scaling parameters and centroids. Materialize `rfm_df` first, as it is read several times."""
    log_features = [F.log1p(feature) for feature in RFM_FEATURES]
    n_customers, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    centroids = []
    if n_customers:
        training_df = rfm_df.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(training_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    model_table = get_segment_model_table(warehouse)
    rows = [
        {"segment": i, "centre": centroid, "means": means, "spreads": stddevs}
        for i, centroid in enumerate(centroids)
    ]
    model_table.replace(create_local_df(warehouse.spark, rows, model_table.schema))


def assign_segments(warehouse: Warehouse, rfm_df: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest saved centroid, or null if no model has been trained."""
    candidates = []
    for segment, centroid, means, stddevs in (
        get_segment_model_table(warehouse).read().collect()
    ):
        squared_distance = sum(
            (value - coord) ** 2
            for value, coord in zip(_standardize_features(means, stddevs), centroid)
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), F.lit(segment).alias("segment")
            )
        )
    nearest_segment = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast(INT)
    )
    return rfm_df.withColumn("segment", nearest_segment)


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.log1p(feature) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(RFM_FEATURES, means, stddevs)
    ]
