import random

import pytest


@pytest.fixture(autouse=True)
def plans_for_large_data(settings):
    """Use shuffle joins with few partitions and disable adaptive partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)
