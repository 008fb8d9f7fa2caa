import random

import pytest

from fareband.llm.staging import HOT_KEY_SETTING


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def as_if_huge(spark, nothing_is_small):
    """Disable broadcast joins and salt every key that has more than a few rows."""
    spark.conf.set(HOT_KEY_SETTING, "5")
    yield
    spark.conf.unset(HOT_KEY_SETTING)
