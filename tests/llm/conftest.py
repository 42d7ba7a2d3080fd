from __future__ import annotations

import pytest

from quarterhouse.sources.local import create_local_df


@pytest.fixture(autouse=True)
def few_tasks(setting):
    """Use enough partitions to distribute small inputs while keeping task startup overhead low."""
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.leafNodeDefaultParallelism", 3)


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a documents DataFrame from texts, with sequential IDs starting at zero."""
    return lambda texts: create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    )


@pytest.fixture(scope="session")
def benchmark(spark):
    return lambda texts: create_local_df(
        spark, enumerate(texts), "item_id long, text string"
    )
