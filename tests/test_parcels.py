"""Records for a single address are packed in their original order."""

import numpy as np
import pyarrow as pa

from featurekiln.operators.parcels import pack, to_records, concat_payloads, unpack


def test_records_for_one_address_are_copied_but_not_sorted(monkeypatch):
    monkeypatch.delattr(np, "argsort")
    records = to_records(row=np.arange(20_000))
    parcels, records["row"] = pack(7, records), 0
    assert parcels["address"].to_pylist() == [7, 7, 7] and not len(pack(7, records[:0]))
    assert unpack(parcels, records.dtype)["row"].tolist() == list(range(20_000))


def test_payloads_of_same_kind_are_concatenated_across_batches():
    records = to_records(row=np.arange(20_000))
    parcels = pa.Table.from_batches(
        [pack(0, records)[1:], pack(0, records[:5], 1), pack(0, records[::2])]
    )
    assert concat_payloads(parcels).to_pylist() == [
        unpack(parcels, records.dtype).tobytes()
    ]
