"""Clustering of cities by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from skyledger.functions.decimals import exact_mean
from skyledger.learning.estimators import feature_vector
from skyledger.sources.scratch import materialize

_FEATURES = {
    "mean_temperature": "temperature_celsius",
    "mean_humidity": "relative_humidity_2m",
    "mean_precipitation": "precipitation",
    "mean_wind_speed": "wind_speed_10m",
}


def cluster_cities_by_climate(readings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each city's four mean measures and its ``climate_group``, from k-means on the standardized means."""
    means = [exact_mean(measure).alias(name) for name, measure in _FEATURES.items()]
    cities = materialize(readings.groupBy("city_name").agg(*means).dropna())
    moments = cities.select(
        *(array(avg(name).cast("double"), stddev_pop(name)) for name in _FEATURES)
    ).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments, strict=True)
        if stddev
    ]
    if not standardized:
        return cities.withColumn("climate_group", lit(0))
    city_features = cities.withColumn("features", feature_vector(standardized))
    model = KMeans(
        k=num_clusters, maxIter=50, tol=0.01, seed=0, predictionCol="climate_group"
    ).fit(city_features)
    return model.transform(city_features).drop("features")
