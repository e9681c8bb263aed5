"""Partition sizing from the expected input size."""

from __future__ import annotations

from reefcat.session import PARTITION_BYTES, shuffle_partitions_for


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(1000 * PARTITION_BYTES) == 1000
    assert shuffle_partitions_for(1000 * PARTITION_BYTES + 1) == 1001
    assert shuffle_partitions_for(100 * 10**12) == 200_000
