from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartilha.functions.codes import first_match, network_code, network_name, state_code
from cartilha.functions.conversions import safe_cast
from cartilha.functions.instants import utc_date
from cartilha.functions.measures import (
    clamp,
    mean,
    percent,
    weighted_mean,
    previous_year_value,
)
from cartilha.functions.scores import score_band
from cartilha.operators.frames import create_literal_df
from cartilha.sources.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from tests.comparison import collect_sorted

VALUE = "value"


@pytest.fixture
def assert_maps(spark):
    def assert_mapping(expression: Column, input_type: DataType, cases: dict) -> None:
        input_df = create_literal_df(
            spark, [(value,) for value in cases], schema(value=input_type)
        )
        assert (
            dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
            == cases
        )

    return assert_mapping


def test_score_bands_include_lower_bound(assert_maps):
    cases = {
        None: "nao_avaliado",
        -5.0: "muito_abaixo",
        692.99: "muito_abaixo",
        693.0: "proximo_abaixo",
        742.99: "proximo_abaixo",
        743.0: "proximo_acima",
        792.99: "proximo_acima",
        793.0: "muito_acima",
    }
    assert_maps(score_band(F.col(VALUE)), DOUBLE, cases)


def test_network_codes_match_exactly(assert_maps):
    unknown_codes = dict.fromkeys(["3.0", " 3", "9", "", "Municipal", None])
    assert_maps(
        network_name(VALUE),
        TEXT,
        {"3": "Municipal", "6": "Pública com Federal"} | unknown_codes,
    )


def test_target_network_names_match_exactly(assert_maps):
    unknown_names = dict.fromkeys(
        ["municipal", "Publica", "Pública", "Pública com Federal", None]
    )
    assert_maps(
        network_code(VALUE), TEXT, {"Municipal": "3", "Pública": "5"} | unknown_names
    )


def test_state_code_returns_short_id_unchanged(assert_maps):
    assert_maps(
        state_code(VALUE), TEXT, {"3550308": "35", " 35": " 3", "3": "3", None: None}
    )


def test_first_match_respects_order_and_skips_null_conditions(assert_maps):
    label = first_match(
        {"large": F.col(VALUE) > 5, "positive": F.col(VALUE) > 0}, "other"
    )
    assert_maps(label, INT, {9: "large", 1: "positive", 0: "other", None: "other"})


@pytest.mark.parametrize(
    ("found", "declared", "kept", "lost"),
    [
        (
            TEXT,
            INT,
            {"3": 3, " +3 ": 3, "-007": -7},
            ["2.0", "", "N/D", "\t3", "3\n", "9" * 11],
        ),
        (
            TEXT,
            DOUBLE,
            {" 55.3 ": 55.3, ".5": 0.5, "5.": 5.0},
            ["55,3", "NaN", "1e999", "5d", "-"],
        ),
        (DOUBLE, TEXT, {3.0: "3", -0.0: "0", 1e19: "1" + "0" * 19}, [3.5, None]),
        (DOUBLE, INT, {2024.0: 2024}, [2024.5, 1e12]),
        (LONG, INT, {2024: 2024}, [2**40]),
        (LONG, TEXT, {3550308: "3550308"}, [None]),
    ],
)
def test_safe_cast_returns_null_for_invalid_or_lossy_casts(
    assert_maps, found, declared, kept, lost
):
    assert_maps(
        safe_cast(F.col(VALUE), found, declared), found, kept | dict.fromkeys(lost)
    )


def test_dates_are_extracted_in_utc(assert_maps):
    cases = {
        datetime(2025, 4, 1, 0, 0, tzinfo=UTC): date(2025, 4, 1),
        datetime(2025, 3, 31, 23, 59, 59, 999999, tzinfo=UTC): date(2025, 3, 31),
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_maps(utc_date(VALUE), TIMESTAMP, cases)


def test_percent_returns_null_for_zero_denominator(assert_maps):
    assert_maps(percent(F.lit(1), VALUE), INT, {4: 25.0, 0: None, None: None})


def test_clamp_preserves_nulls(assert_maps):
    assert_maps(
        clamp(VALUE, (0, 100)), DOUBLE, {-1.0: 0.0, 5.0: 5.0, 120.0: 100.0, None: None}
    )


def test_mean_of_identical_values_is_exact(spark):
    df = create_literal_df(spark, [(0.1,)] * 3, schema(value=DOUBLE))
    assert df.agg(mean(VALUE)).first()[0] == 0.1


def test_weighted_mean_skips_rows_with_null_value_or_weight(spark):
    rows = [(10.0, 1.0), (20.0, 3.0), (None, 5.0), (99.0, None)]
    df = create_literal_df(spark, rows, schema(value=DOUBLE, weight=DOUBLE))
    assert df.agg(weighted_mean(VALUE, "weight")).first()[0] == 17.5


def test_previous_year_value_is_null_when_prior_year_is_missing(spark):
    rows = [("a", 2021, 1), ("a", 2023, 2), ("a", 2024, 3), ("b", 2024, 4)]
    series_df = create_literal_df(spark, rows, schema(place=TEXT, ano=INT, value=INT))
    lagged_df = series_df.select(VALUE, previous_year_value(VALUE, "place"))
    assert collect_sorted(lagged_df) == [(1, None), (2, None), (3, 2), (4, None)]
