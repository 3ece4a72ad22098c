import pytest
from hypothesis import HealthCheck, settings

from shelfcast.llm import rows
from shelfcast.llm.tables import SCHEMAS

# Spark jobs share the machine with these tests, so per-example timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture
def corpus(table, tmp_path):
    """Return a function that writes rows as corpus tables and returns their directory."""

    def write_corpus(**tables):
        for name, data in tables.items():
            table(data, SCHEMAS[name]).coalesce(2).write.parquet(
                f"{tmp_path}/in/{name}.parquet"
            )
        return f"{tmp_path}/in"

    return write_corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast limit, and with one low enough to force shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(rows, "MAX_BROADCAST_ENTRIES", 1)
        monkeypatch.setattr(rows, "N_HOT_KEYS", 2)
