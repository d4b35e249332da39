"""Approximate aggregates from mergeable sketches, in one scan without shuffling student rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.codes import explode_state_and_country, explode_year_and_all
from cartilha.operators.frames import alias_columns

# 2**14 HyperLogLog registers: about 0.8% standard error, and negligible error at low cardinality.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (10, 50, 90)


def approx_coverage_counts(students: DataFrame) -> DataFrame:
    """Estimate distinct students and schools by year and state, with all-year and national totals.

    Totals merge the per-group sketches, so an ID that appears in several groups is counted once.
    """
    id_cols = {"students": "id_aluno", "schools": "id_escola"}

    def build_sketch(column: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed_value, SKETCH_PRECISION).alias(column)

    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(col))
        for name, col in id_cols.items()
    }
    return (
        students.filter(F.col("ano").isNotNull())
        .groupBy("ano", "sigla_uf")
        .agg(F.count("*").alias("rows"), *map(build_sketch, id_cols.values()))
        .withColumn("period", explode_year_and_all())
        .withColumn("sigla_uf", explode_state_and_country())
        .groupBy("period", "sigla_uf")
        .agg(*alias_columns(row_count=F.sum("rows"), **estimates))
    )


def approx_score_quantiles(students: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of valid scores by year and municipality."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("proficiencia", probabilities, QUANTILE_ACCURACY)
    return (
        students.filter("aluno_valido")
        .dropna(subset=["ano", "id_municipio", "proficiencia"])
        .groupBy("ano", "id_municipio")
        .agg(
            *alias_columns(students=F.count("*"), min_score=F.min("proficiencia")),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
            F.max("proficiencia").alias("max_score"),
        )
    )
