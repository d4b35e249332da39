"""Profiles of educational vulnerability, so that help can be designed by type of municipality."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import REPORT_YEAR
from cartilha.plans.models.examples import build_profiles_for_years
from cartilha.plans.models.learning import standardize_features
from cartilha.session import map_concurrently
from cartilha.sources.scratch import materialize

FEATURES = ["taxa_alfabetizacao", "media_portugues", "participation_pct"]
NUM_CLUSTERS = 4
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 300
NUM_PARTITIONS = 8


def cluster_by_vulnerability(
    results: DataFrame,
    students: DataFrame,
    year: int = REPORT_YEAR,
    clusters: int = NUM_CLUSTERS,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Each municipality's k-means cluster, numbered from the lowest mean rate upwards.

    A single start can settle in a poor local optimum, so the best of several is taken. A fit runs
    in ``partitions`` tasks, whatever the data or the cluster: the starting centres are sampled by
    position, so only a fixed layout makes reruns agree. Raise it for millions of municipalities.
    """
    profiles = (
        build_profiles_for_years(results, students, year)
        .select("id_municipio", *FEATURES)
        .dropna()
    )
    profiles = materialize(profiles)
    point = F.struct(*FEATURES)
    count, varied = profiles.agg(F.count("*"), F.min(point) < F.max(point)).first()
    if not varied:
        return profiles.withColumn("cluster_number", F.lit(1))

    scaled = standardize_features(profiles, [F.col(feature) for feature in FEATURES])
    points = (
        profiles.repartition(partitions, "id_municipio")
        .sortWithinPartitions("id_municipio")
        .withColumn("features", array_to_vector(F.array(*scaled)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed, initSteps=clusters, maxIter=MAX_ITERATIONS
        ).fit(points)

    models = map_concurrently(profiles.sparkSession, fit, SEEDS).values()
    best = min(models, key=lambda model: round(model.summary.trainingCost / count, 9))
    centres = [tuple(centre) for centre in best.clusterCenters()]
    by_rate = sorted(range(len(centres)), key=centres.__getitem__)
    number = F.array_position(F.lit(by_rate), F.col("prediction")).cast("int")
    return best.transform(points).select(
        *profiles.columns, number.alias("cluster_number")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """The size and mean features of each cluster."""
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    return clustered.groupBy("cluster_number").agg(
        F.count("*").alias("municipalities"), *means
    )
