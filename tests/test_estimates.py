"""Tests comparing approximate aggregates and iterative fits with exact in-memory references."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from types import SimpleNamespace

import numpy as np
import pytest

from cartilha.plans.estimates import queries
from tests.builders import student
from tests.comparison import collect_sorted, run_sql


@pytest.fixture(scope="module", params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def students(data) -> list[SimpleNamespace]:
    sql = """
        SELECT *, coalesce(presenca = '1' AND preenchimento_caderno = '1', false) AS valid,
            valid AND coalesce(peso_aluno > 0, false) AS tested,
            if(alfabetizado = '1', 100, 0) AS literate
        FROM alunos LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
    """
    return [SimpleNamespace(**row) for row in run_sql(sql, data).to_pylist()]


def group_rows(rows: Iterable[SimpleNamespace], *columns: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return dict(groups)


def drop_null_rows(
    rows: Iterable[SimpleNamespace], *columns: str
) -> list[SimpleNamespace]:
    return [
        row
        for row in rows
        if all(getattr(row, column) is not None for column in columns)
    ]


def index_by_key(df, num_key_columns: int) -> dict:
    rows = df.collect()
    rows_by_key = {row[:num_key_columns]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def rate(rows: list, weight_fn: Callable = lambda row: row.peso_aluno) -> float:
    return np.average(
        [row.literate for row in rows], weights=[weight_fn(row) for row in rows]
    )


def numbers(rows: list, column: str) -> np.ndarray:
    return np.unique([getattr(row, column) for row in rows], return_inverse=True)[1]


def test_distinct_counts_are_within_five_percent(spark, data, students):
    groups = defaultdict(list)
    for (year, state), rows in group_rows(
        drop_null_rows(students, "ano"), "ano", "sigla_uf"
    ).items():
        for period in (str(year), "all"):
            groups[period, state] += rows
            groups[period, "BR"] += rows
    actual = index_by_key(queries.approx_coverage_counts(spark, data), 2)
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        assert actual[key].row_count == len(rows)
        for estimate_column, id_column in (
            ("students", "id_aluno"),
            ("schools", "id_escola"),
        ):
            exact_count = len(group_rows(drop_null_rows(rows, id_column), id_column))
            assert actual[key][estimate_column] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_quantiles_are_observed_scores_within_one_percent_rank_error(
    spark, data, students
):
    scored_rows = drop_null_rows(
        (row for row in students if row.valid), "ano", "id_municipio", "proficiencia"
    )
    groups = group_rows(scored_rows, "ano", "id_municipio")
    actual = index_by_key(queries.approx_score_quantiles(spark, data), 2)
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        scores = np.array([row.proficiencia for row in rows])
        stats = actual[key]
        assert stats.students == len(scores)
        assert (stats.min_score, stats.max_score) == (scores.min(), scores.max())
        for probability, score in (
            (0.1, stats.p10),
            (0.5, stats.p50),
            (0.9, stats.p90),
        ):
            assert score in scores
            assert (scores < score).sum() <= (probability + 0.01) * len(scores) + 1
            assert (scores <= score).sum() >= (probability - 0.01) * len(scores) - 1


def test_calibration_matches_reference_raking(spark, data, students):
    cells = group_rows(
        drop_null_rows(students, "ano", "id_municipio", "rede"),
        "ano",
        "id_municipio",
        "rede",
    )
    eligible_rows = [
        row
        for rows in cells.values()
        if any(row.tested for row in rows)
        for row in rows
    ]
    for rows in group_rows(eligible_rows, "ano").values():
        weights = np.array([row.peso_aluno if row.tested else 0 for row in rows])
        margins = [numbers(rows, "id_municipio"), numbers(rows, "rede")]
        for margin in margins * 1000:
            weights *= (np.bincount(margin) / np.bincount(margin, weights))[margin]
        for row, weight in zip(rows, weights):
            row.raked = weight

    groups = group_rows(eligible_rows, "ano", "sigla_uf", "rede")
    actual = index_by_key(queries.absence_calibrated_rates(spark, data), 3)
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        tested_rows = [row for row in rows if row.tested]
        rates = rate(tested_rows), rate(tested_rows, lambda row: row.raked)
        expected = (len(rows), sum(row.raked for row in rows), *rates)
        assert actual[key][3:] == pytest.approx(expected, rel=1e-6)


def test_booklet_effects_match_reference_backfitting(spark, data, students):
    valid_rows = (row for row in students if row.valid)
    scored_rows = drop_null_rows(
        valid_rows, "ano", "id_escola", "caderno", "proficiencia"
    )
    expected = {}
    for (year,), rows in group_rows(scored_rows, "ano").items():
        scores = np.array([row.proficiencia for row in rows])
        school_codes, booklet_codes = numbers(rows, "id_escola"), numbers(
            rows, "caderno"
        )
        effects = np.zeros(booklet_codes.max() + 1)
        for _ in range(1000):
            school_means = np.bincount(
                school_codes, scores - effects[booklet_codes]
            ) / np.bincount(school_codes)
            effects = np.bincount(
                booklet_codes, scores - school_means[school_codes]
            ) / np.bincount(booklet_codes)
        for booklet, code in {
            row.caderno: code for row, code in zip(rows, booklet_codes)
        }.items():
            booklet_scores = scores[booklet_codes == code]
            expected[year, booklet] = (
                len(booklet_scores),
                booklet_scores.mean(),
                scores.mean() + effects[code],
            )

    actual = index_by_key(queries.booklet_effects(spark, data), 2)
    assert actual.keys() == expected.keys()
    for key, expected_stats in expected.items():
        assert actual[key][2:] == pytest.approx(expected_stats, abs=1e-5)


def test_booklet_effects_control_for_school_performance(spark, make_data):
    student_counts = {
        ("weak", "A"): 50,
        ("weak", "B"): 1,
        ("strong", "A"): 1,
        ("strong", "B"): 50,
    }
    rows = [
        student(
            None,
            800.0 if school == "strong" else 700.0,
            id_escola=school,
            caderno=booklet,
        )
        for school, booklet in Counter(student_counts).elements()
    ]
    effects_df = queries.booklet_effects(spark, make_data(alunos=rows))
    assert dict(
        collect_sorted(effects_df, "caderno", "adjusted_mean")
    ) == pytest.approx({"A": 750, "B": 750})
