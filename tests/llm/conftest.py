import pytest

from spendcast.llm import jobs


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch, many_partitions: None) -> None:
    """Simulate a large dataset by disabling broadcasts and shuffle partition coalescing."""
    monkeypatch.setattr(jobs, "BROADCAST_BYTES", -1)
