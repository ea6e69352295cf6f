"""Fixture for input tables with enough labelled data to evaluate a classifier."""

import os

import pytest


@pytest.fixture(scope="session")
def larger_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
