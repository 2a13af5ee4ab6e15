"""Cluster topics by the shape of their heat curve, such as spike, slow rise or decay."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import HOUR, floor_div, period_index
from trendloom.models.training import warn_if_not_converged
from trendloom.operators.readings import get_readings_with_heat
from trendloom.plans.ordered import running_count, with_running_aggregates
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import save_table

CURVE_POINTS = 8


def curve_shapes(items: DataFrame) -> DataFrame:
    """Sample heat at evenly spaced readings per list and topic, normalized to a maximum of 1.

    Curves with fewer than `CURVE_POINTS` readings are excluded.
    """
    indexed = with_running_aggregates(
        get_readings_with_heat(items).withColumn(
            "block", period_index("crawled_at", HOUR)
        ),
        ["source", "title"],
        ["crawled_at"],
        before={"earlier": running_count()},
        after={"later": running_count()},
    ).fillna(0, ["earlier", "later"])
    index = F.col("earlier")
    last_index = F.col("earlier") + F.col("later")
    heat_samples = [
        F.max(
            F.when(
                index == floor_div(point * last_index, CURVE_POINTS - 1), F.col("heat")
            )
        )
        for point in range(CURVE_POINTS)
    ]
    shape = F.transform("heats", lambda heat: heat / F.array_max("heats"))
    return (
        indexed.filter(last_index >= CURVE_POINTS - 1)
        .groupBy("source", "title")
        .agg(F.array(*heat_samples).alias("heats"))
        .select("source", "title", shape.alias("shape"))
    )


def cluster_shapes(
    items: DataFrame,
    output: str,
    clusters: int = 4,
    seed: int = 1,
    iterations: int = 50,
) -> DataFrame:
    """Cluster the topics' heat curves by shape using k-means.

    Writes the `shapes` table (each curve with its `cluster`) and the `clusters` table (mean shape
    and size per cluster) under `output`, and returns `shapes`.
    """
    shapes = materialize(curve_shapes(items))
    if shapes.isEmpty():
        clustered = shapes.withColumn("cluster", F.lit(0))
    else:
        features_df = shapes.withColumn("features", array_to_vector(F.col("shape")))
        kmeans = KMeans(k=clusters, seed=seed, maxIter=iterations, tol=2e-3)
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        warn_if_not_converged("clustering of shapes", model.summary.numIter, iterations)
        clustered = model.transform(features_df).drop("features")
    clustered = save_table(clustered, f"{output}/shapes")

    mean_shape = F.array(
        *(F.avg(F.get("shape", point)) for point in range(CURVE_POINTS))
    )
    agg_exprs = [mean_shape.alias("shape"), F.count("*").alias("size")]
    save_table(clustered.groupBy("cluster").agg(*agg_exprs), f"{output}/clusters")
    return clustered
