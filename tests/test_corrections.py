from datetime import date

import pytest

from cartilha.plans.corrections import queries
from cartilha.plans.corrections.refresh import IntegrationRefresh
from cartilha.plans.silver.tables import INTEGRATION, QUARANTINE
from cartilha.sources.schemas import RESULT_EVENTS
from tests.builders import OTHER_TOWN, THIRD_TOWN, TOWN, day, event, result, target
from tests.comparison import collect_sorted, to_arrow


def test_monthly_refreshes_match_full_rebuild(
    spark, lake, refine, make_data, monkeypatch
):
    def create_events_df(events: list[dict]):
        path = f"{make_data(eventos_indicador=events)}/eventos_indicador.parquet"
        return spark.read.schema(RESULT_EVENTS).parquet(path)

    def raise_connection_error(_):
        raise ConnectionError("the cluster went away")

    targets = [target(TOWN)]
    initial_silver = refine(
        municipios=[result(), result(), result(OTHER_TOWN)], metas_municipios=targets
    )
    march_events = [
        event(1, result(TOWN, 70.0), 20),
        event(2, result(OTHER_TOWN), 3, operacao="delete"),
    ]
    april_events = [
        event(3, result(TOWN, 10.0), 5, received=40),
        event(4, result(THIRD_TOWN), 41),
    ]

    assert IntegrationRefresh(initial_silver, lake).catch_up(
        create_events_df(march_events[:1])
    ) == ["2025-03"]
    failing_refresh = IntegrationRefresh(initial_silver, lake)
    monkeypatch.setattr(failing_refresh.quarantine, "merge", raise_connection_error)
    with pytest.raises(ConnectionError):
        failing_refresh.catch_up(create_events_df(march_events + april_events))
    refresh = IntegrationRefresh(initial_silver, lake)
    assert refresh.catch_up(create_events_df(march_events + april_events)) == [
        "2025-03",
        "2025-04",
    ]
    assert (
        refresh.catch_up(create_events_df(april_events + march_events + march_events))
        == []
    )

    final_results = [result(TOWN, 70.0), result(THIRD_TOWN)]
    rebuilt_silver = refine(municipios=final_results, metas_municipios=targets)
    for refreshed_table, table in (
        (refresh.integration, INTEGRATION),
        (refresh.quarantine, QUARANTINE),
    ):
        assert collect_sorted(
            refreshed_table.read(), *table.schema.names
        ) == collect_sorted(rebuilt_silver.read(table))


def test_delete_closes_current_version_without_opening_new_one(spark, make_data):
    events = [
        event(9, result(rate=70.0), 1),
        event(5, result(rate=None), 1),
        event(1, result(), 2, operacao="delete"),
        event(2, result(rate=80.0), 3),
        event(3, result(), 4, operacao="ping"),
    ]
    data = make_data(
        municipios=[result(rate=50.0), result()], eventos_indicador=events * 2
    )
    versions = to_arrow(queries.indicator_version_history(spark, data)).sort_by(
        "version_number"
    )
    assert [tuple(row.values())[4:] for row in versions.to_pylist()] == [
        (1, None, 55.0, None, day(1), False),
        (2, 5, None, day(1), day(1), False),
        (3, 9, 70.0, day(1), day(2), False),
        (4, 2, 80.0, day(3), None, True),
    ]


def test_correction_takes_effect_day_after_receipt(spark, make_data):
    april_first_event = event(1, result(rate=70.0), 0, received=31)
    data = make_data(
        municipios=[result(rate=50.0)],
        metas_municipios=[target()],
        eventos_indicador=[
            april_first_event,
            event(2, result(), 70, operacao="delete"),
        ],
    )
    assert collect_sorted(queries.attainment_as_known(spark, data))[1:4] == [
        (date(2025, 4, 1), 1, 0, 0.0),
        (date(2025, 5, 1), 1, 1, 100.0),
        (date(2025, 6, 1), 0, 0, 0.0),
    ]
