"""Tests that forest training and scoring optimizations do not change the results."""

import numpy as np
import pytest

from featurekiln.models.forest import Forest, ForestSettings, make_numeric_features
from featurekiln.operators.parcels import pack, to_records, unpack


def test_constant_features_do_not_prevent_splits_on_informative_features(spark):
    feature_names = [f"x{i}" for i in range(66)]
    constant_exprs = [f"0 AS {name}" for name in feature_names[:64]]
    df = spark.range(600).selectExpr(
        "id",
        *constant_exprs,
        "id % 4 AS x64",
        "id DIV 4 AS x65",
        "hash(id) % 1000 AS y",
    )
    tree = Forest.fit(
        df,
        ["id"],
        make_numeric_features(feature_names),
        "y",
        ForestSettings(1, feature_share=0.5, bootstrap=False),
    )
    assert tree.predict(df).filter("prediction != y").isEmpty()


@pytest.mark.parametrize("last, n_bytes", [(255, 1), (256, 2), (65_536, 4)])
def test_pack_sorts_addresses_using_smallest_dtype(monkeypatch, last, n_bytes):
    key_sizes = []
    original_argsort = np.argsort
    records = to_records(row=np.arange(4))
    monkeypatch.setattr(
        np,
        "argsort",
        lambda keys, kind: key_sizes.append(keys.itemsize)
        or original_argsort(keys, kind=kind),
    )
    packed = pack(np.array([last, 0, 1, 0]), records)
    assert packed["address"].to_pylist() == [0, 1, last] and key_sizes == [n_bytes]
    assert unpack(packed, records.dtype)["row"].tolist() == [1, 3, 2, 0]
