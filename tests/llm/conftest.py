"""Fixtures for the corpus operator tests."""

import pytest

from voltmere.llm import lines, linking, minhash


@pytest.fixture
def pairs_tested(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each deduplication pass."""
    pair_counts = []

    def linked_groups_spy(members, fetch, verify, overlap):
        def count_and_verify(pairs_df):
            pair_counts.append(pairs_df.count())
            return verify(pairs_df)

        return linking.linked_groups(members, fetch, count_and_verify, overlap)

    for module in (lines, minhash):
        monkeypatch.setattr(module, "linked_groups", linked_groups_spy)
    return pair_counts
