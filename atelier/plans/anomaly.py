"""Learned anomaly detection on 5-minute sensor feature windows.

Feature windows (mean and spread per measurement type) are imputed with
column medians, standardised, clustered by k-means, and scored by the
distance to their own centre; windows beyond the 95th percentile distance
are anomalies. Every step is a Spark job: one aggregate builds the
features, one yields all medians, one all means and spreads, and distances
to the centres are plain column expressions (no Python per row).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from math import isclose

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_TYPES = ("temperature", "pression", "humidite")
FEATURES = tuple(f"{t}_{s}" for t in FEATURE_TYPES for s in ("avg", "std"))
WINDOW_KEYS = ("capteur_id", "ligne_production", "zone")
FEATURE_WINDOWS = (
    "capteur_id STRING, ligne_production STRING, zone STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    + ", ".join(f"{f} DOUBLE" for f in FEATURES)
)
QUANTILE_ACCURACY = 10000
# Windows farther than this quantile of distances are anomalies; beyond
# CRITICAL_FACTOR times that distance they are critical.
DISTANCE_QUANTILE = 0.95
CRITICAL_FACTOR = 1.5


def sensor_feature_windows(readings: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Per sensor, line, zone and window: mean and sample stddev of each measurement type.

    A conditional aggregate per type (the rewrite Spark applies to a pivot
    with listed values) in one pass; readings of other types only make the
    row exist.
    """
    aggs = []
    for t in FEATURE_TYPES:
        v = F.when(F.col("type_mesure") == t, F.col("valeur"))
        aggs += [F.avg(v).alias(f"{t}_avg"), F.stddev_samp(v).alias(f"{t}_std")]
    g = readings.groupBy(*WINDOW_KEYS, F.window("timestamp_capteur", size).alias("w")).agg(*aggs)
    return g.select(
        *WINDOW_KEYS, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *FEATURES
    )


def column_quantiles(features: DataFrame, cols=FEATURES, probs=(0.5, 0.95)) -> DataFrame:
    """Non-null count, approximate median and 95th percentile of each column, all in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.percentile_approx(c, list(probs), QUANTILE_ACCURACY).alias(f"{c}__q"),
        ]
    one = features.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.get(F.col(f"{c}__q"), 0).alias("mediane"),
            F.get(F.col(f"{c}__q"), 1).alias("p95"),
        )
        for c in cols
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fill_values(features: DataFrame, cols=FEATURES) -> dict[str, float]:
    """Median of each column (0 for an all-NULL column): six numbers kept for scoring."""
    q = column_quantiles(features, cols, (0.5,)).collect()
    return {r["column_name"]: (float(r["mediane"]) if r["mediane"] is not None else 0.0) for r in q}


def impute_features(features: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace NULL features with their fill value; other values stay unchanged."""
    return features.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


@dataclass
class AnomalyModel:
    """Everything that scoring needs: fill values, mean and spread of each feature, centres and the distance threshold."""

    fills: dict[str, float]
    means: list[float]
    spreads: list[float]
    centres: list[list[float]]
    threshold: float = 0.0

    @classmethod
    def fit(cls, features: DataFrame, k: int = 3, seed: int = 42) -> AnomalyModel:
        """Fit all values to feature windows, which are read several times."""
        fills = fill_values(features)
        imputed = impute_features(features, fills)
        stats = [f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("spread", F.stddev_samp))]
        row = imputed.agg(*stats).first()
        model = cls(fills, *([float(row[f"{name}_{c}"] or 0.0) for c in FEATURES] for name in ("mean", "spread")), [])
        model.centres = fit_centres(model.scaled(imputed), k, seed)
        far = model.cluster(features).agg(F.percentile_approx("distance_centre", DISTANCE_QUANTILE, QUANTILE_ACCURACY))
        model.threshold = float(far.first()[0] or 0.0)
        return model

    def scaled(self, imputed: DataFrame) -> DataFrame:
        """Add ``scaled``: each feature less its mean, divided by its spread; 0 where there is none."""
        each = [
            (F.col(c) - mean) / spread if spread else F.lit(0.0) for c, mean, spread in zip(FEATURES, self.means, self.spreads)
        ]
        return imputed.withColumn("scaled", F.array(*each))

    def cluster(self, features: DataFrame) -> DataFrame:
        """Feature windows with missing values filled, their cluster and the distance to its centre."""
        return nearest_centre(self.scaled(impute_features(features, self.fills)), self.centres).drop("scaled")

    def severity(self) -> Column:
        """'critical' past 1.5 times the threshold, else 'warning' past it, else NULL."""
        distance = F.col("distance_centre")
        return F.when(distance > CRITICAL_FACTOR * self.threshold, "critical").when(distance > self.threshold, "warning")

    def anomalies(self, features: DataFrame) -> DataFrame:
        """The windows beyond the threshold."""
        found = self.cluster(features).withColumn("severite", self.severity()).where("severite IS NOT NULL")
        found = found.withColumn("timestamp_detection", F.col("window_start"))
        means = [f"{t}_avg" for t in FEATURE_TYPES]
        return found.select(
            "capteur_id", "timestamp_detection", *means, "distance_centre", "severite", "ligne_production", "zone",
            F.lit("kmeans_distance").alias("modele_detection"),
        )

    def scores(self, features: DataFrame) -> DataFrame:
        """Distance and severity of every window; each depends on the window and the fitted values alone."""
        return self.cluster(features).select(
            *WINDOW_KEYS, "window_start", "distance_centre", F.lit(self.threshold).alias("seuil"), self.severity().alias("severite")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all values as one line of JSON, replacing an earlier save."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value STRING").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        return cls(**json.loads(spark.read.text(path).first()[0]))


def nearest_centre(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add ``cluster``, the number of the nearest centre (the smaller of two as near), and ``distance_centre``."""

    def distance(centre: list[float]) -> Column:
        return F.sqrt(sum(((F.col("scaled")[i] - x) * (F.col("scaled")[i] - x) for i, x in enumerate(centre)), F.lit(0.0)))

    each = [F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    nearest = F.array_min(F.array(*each)) if each else F.lit(None).cast("struct<distance: double, cluster: int>")
    found = scaled.withColumn("__nearest", nearest)
    return found.withColumns({"cluster": F.col("__nearest.cluster"), "distance_centre": F.col("__nearest.distance")}).drop("__nearest")


def fit_centres(scaled: DataFrame, k: int, seed: int, tolerance: float = 5e-5) -> list[list[float]]:
    """Centres that are the means of their own members, up to a relative ``tolerance``.

    A few passes of MLlib's k-means give the start. Then centres move to the means
    of their members until they are there already: each pass is one aggregate
    with a row per cluster.
    """
    if scaled.isEmpty():
        return []
    vectors = scaled.select(array_to_vector("scaled").alias("features"))
    centres = [[float(x) for x in c] for c in KMeans(k=k, seed=seed, maxIter=20, tol=1e-4).fit(vectors).clusterCenters()]
    while True:
        means = [F.avg(F.col("scaled")[i]) for i in range(len(FEATURES))]
        moved = [list(c) for c in centres]
        for number, *mean in nearest_centre(scaled, centres).groupBy("cluster").agg(*means).collect():
            moved[number] = mean
        if all(isclose(a, b, rel_tol=tolerance, abs_tol=1e-9) for c, m in zip(centres, moved) for a, b in zip(c, m)):
            return centres
        centres = moved
