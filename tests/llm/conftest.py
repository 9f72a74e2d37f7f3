"""Shared fixtures for the corpus table directories."""

from __future__ import annotations

import pytest

from reqsift.llm.groups import BLOCK_BYTES_SETTING


@pytest.fixture(scope="session")
def corpus_dir(supplied_data) -> str:
    return str(supplied_data / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir(supplied_data) -> str:
    return str(supplied_data / "sf0.1")


@pytest.fixture
def small_blocks(configured):
    """Lower the block size so groups of more than about ten texts are split like large groups."""
    configured({BLOCK_BYTES_SETTING: "24000"})
