"""Test helper for measuring a model's shuffle volume."""

from types import ModuleType

from pyspark.sql import functions as F
from pyspark.sql.functions import length


def track_shuffle_bytes(monkeypatch, module: ModuleType) -> list[int]:
    """Patch `module.deliver` and return a list that records the payload size in bytes of each call."""
    payload_sizes = []
    original_deliver = module.deliver

    def measure_and_deliver(packed_df, n_addresses):
        payload_sizes.append(packed_df.agg(F.sum(length("content"))).first()[0])
        return original_deliver(packed_df, n_addresses)

    monkeypatch.setattr(module, "deliver", measure_and_deliver)
    return payload_sizes
