import pytest

from flatlake.llm import parcels


@pytest.fixture
def relayed(monkeypatch):
    """Lower the fan-out to force the multi-stage shuffle used for large corpora."""
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
