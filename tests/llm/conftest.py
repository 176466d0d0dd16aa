import pytest

from ratemill.llm import near_duplicates
from ratemill.operators import skew


@pytest.fixture
def as_if_large(no_broadcasts, monkeypatch):
    """Force the large-corpus code paths by disabling broadcasts and lowering skew thresholds."""
    monkeypatch.setattr(skew, "_LOOKUPS_PER_LANE", 5)
    monkeypatch.setattr(near_duplicates, "_MEETINGS_PER_LANE", 2)
    monkeypatch.setattr(near_duplicates, "_POSTINGS_PER_LANE", 20)
