"""Images are converted to pixel arrays in small chunks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featurekiln.functions import pixels


def test_large_batch_is_chunked_and_preserves_order(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda *columns: func)
    preprocess = pixels.preprocess_image(col("image"), 1, col("seed"))
    images = pa.array(
        [
            {"width": 1, "height": 1, "data": bytes([intensity] * 3)}
            for intensity in range(200)
        ]
    )
    chunks = list(preprocess(iter([(images, pa.nulls(200, pa.int64()))])))
    assert list(map(len, chunks)) == [128, 72]
    assert (np.diff(pa.concat_arrays(chunks).to_pylist(), axis=0) > 0).all()
