"""Feature selection scores the first forest while the second is being fitted."""

from threading import Event

from featurekiln.plans.auction_forests import EncodedSales, select_features


def test_first_forest_is_scored_concurrently_with_refit(spark, small_dir, monkeypatch):
    scoring_started = Event()
    overlaps = []
    original_fit = EncodedSales.fit
    original_score = EncodedSales.validation_r2

    def fit_spy(sales, settings, *excluded_features):
        if excluded_features:
            overlaps.append(scoring_started.wait(20))
        return original_fit(sales, settings, *excluded_features)

    monkeypatch.setattr(EncodedSales, "fit", fit_spy)
    monkeypatch.setattr(
        EncodedSales,
        "validation_r2",
        lambda *args: scoring_started.set() or original_score(*args),
    )
    assert select_features(
        spark, small_dir, max_depth=2
    ).count() == 16 and overlaps == [True]
