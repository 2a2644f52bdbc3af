"""The number of term-counting tasks scales with the size of the input text."""

from featurekiln.operators.frames import source_bytes
from featurekiln.plans import review_corpus


def test_task_count_is_not_capped_by_shuffle_partitions(spark, small_dir, monkeypatch):
    reviews_df = review_corpus.read_reviews(spark, small_dir)
    monkeypatch.setattr(
        review_corpus, "TEXT_BYTES_PER_TASK", source_bytes(reviews_df) // 5
    )
    assert (
        review_corpus.repartition_by_review(reviews_df, 3).rdd.getNumPartitions() == 15
    )
    assert source_bytes(
        reviews_df.join(reviews_df.select("review_id"), "review_id")
    ) == source_bytes(reviews_df)
