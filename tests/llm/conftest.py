import pytest

from cartilha.operators import joins


@pytest.fixture
def without_broadcasts(configure, monkeypatch) -> None:
    """Disable broadcast joins so that every join runs as if both sides were large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
