from __future__ import annotations

import pytest

from placematch.llm import frames


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    """Reduce the block size so that a few short documents span multiple blocks."""
    monkeypatch.setattr(frames, "BLOCK_BYTES", 2_000)
