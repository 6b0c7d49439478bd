"""Verify that `small_tasks` config overrides apply only within the context manager."""

import pytest

from tests.support import configured
from tillroll.operators.sizing import (
    ADVISORY_PARTITION_SIZE_KEY,
    INITIAL_PARTITIONS_KEY,
    MAX_PARTITION_BYTES_KEY,
    TASK_BYTES,
    small_tasks,
)


def test_small_tasks_restores_session_config_when_outermost_context_exits(spark):
    def get_conf_values() -> list[str | None]:
        return [
            spark.conf.get(key, None)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                INITIAL_PARTITIONS_KEY,
            )
        ]

    one_gib_df = spark.range(2**27)
    with configured(spark, {ADVISORY_PARTITION_SIZE_KEY: "4k"}):
        original_values = get_conf_values()
        with pytest.raises(ConnectionError), small_tasks(one_gib_df):
            with small_tasks(spark.range(1)):
                pass
            assert get_conf_values() == [str(TASK_BYTES), "4096", "256"]
            raise ConnectionError("made-up stop")
        assert get_conf_values() == original_values
