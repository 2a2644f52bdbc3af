"""Tests for forests and trees: invariants on small synthetic tables and holdout accuracy on the sample sales."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, when
from featurekiln.models.exact_tree import (
    best_split_per_feature,
    grow_sampled_trees,
    grow_tree,
)
from featurekiln.models.forest import Feature, Forest, ForestSettings
from featurekiln.plans import auction_forests, auction_trees, retail
from featurekiln.sources.delimited import read_as_strings
from featurekiln.sources.runs import Run
from tests.comparison import assert_same_rows, load_table

FEATURES = [
    Feature("x", "x"),
    Feature("x_sign", "x"),
    Feature("kind", "kind", True),
    Feature("flat", "flat"),
]
SMALL_FOREST_SETTINGS = ForestSettings(trees=4, min_leaf=2, max_depth=3)


def r2(predictions, targets) -> float:
    return 1 - np.mean((np.asarray(predictions) - np.asarray(targets)) ** 2) / np.var(
        targets
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=300).round(1)
    kind = rng.integers(3, size=300)
    y = np.where(x > 1.5, 3.0, x + 2 * (kind == 1) + rng.normal(scale=0.1, size=300))
    table = pd.DataFrame(
        {"id": range(300), "x": x, "x_sign": x > 0, "kind": kind, "flat": 1.0, "y": y}
    )
    return spark.createDataFrame(table).coalesce(2)


@pytest.fixture(scope="module")
def forest(examples):
    return Forest.fit(examples, ["id"], FEATURES, "y", SMALL_FOREST_SETTINGS)


def test_predictions_are_unchanged_by_repartitioning_and_save_load(
    spark, examples, forest, output_dir
):
    with Run.start(spark, output_dir) as run:
        Forest.fit(
            examples.repartition(5), ["id"], FEATURES, "y", SMALL_FOREST_SETTINGS
        ).save(run)
    assert_same_rows(Forest.load(run).predict(examples), forest.predict(examples))


def test_forest_prediction_is_mean_of_tree_predictions(examples, forest):
    scored = forest.predict_each(forest.predict(examples)).toPandas()
    assert np.stack(scored.tree_predictions).mean(axis=1) == pytest.approx(
        scored.prediction
    )
    assert (
        len(np.unique(np.stack(scored.tree_predictions), axis=1).T)
        == SMALL_FOREST_SETTINGS.trees
    )
    importances = forest.importances()
    assert list(importances) == ["x", "kind", "flat"] and sum(
        importances.values()
    ) == pytest.approx(1)


def test_bias_and_contributions_sum_to_prediction(examples, forest):
    explained = forest.explain(examples).toPandas()
    contributions = np.stack(explained.contributions)
    assert (explained.bias + contributions.sum(axis=1)).tolist() == pytest.approx(
        explained.prediction
    )
    assert not contributions[:, 2].any()
    assert contributions[explained.kind == 1, 1].mean() > 0.5


def test_own_target_does_not_leak_into_out_of_bag_prediction(examples):
    def score_row_seven(df):
        model = Forest.fit(
            df, ["id"], FEATURES, "y", ForestSettings(trees=8, max_depth=2)
        )
        return model.predict_out_of_bag(df.where("id = 7")).first()

    baseline = score_row_seven(examples)
    perturbed = score_row_seven(
        examples.withColumn("y", when(col("id") == 7, 1e4).otherwise(col("y")))
    )
    assert 0 < len(baseline.oob_trees) < 8
    assert (
        perturbed.oob_prediction == baseline.oob_prediction
        and perturbed.prediction > baseline.prediction + 1
    )


def test_single_task_tree_matches_level_wise_tree(spark, examples):
    features = ["flat", "x", "kind"]
    (single_task_tree,) = grow_sampled_trees(
        examples, ["id"], features, "y", trees=1, sample_rows=1000, min_leaf=40
    )
    level_wise_tree = grow_tree(examples, features, "y", max_depth=8, min_leaf=40)
    assert_same_rows(single_task_tree.to_frame(spark), level_wise_tree.to_frame(spark))
    leaves = examples.groupBy(single_task_tree.prediction()).agg(avg("y"), count("*"))
    expected = [
        (node.mean_target, node.mean_target, node.n_rows)
        for node in level_wise_tree.nodes
        if not node.feature
    ]
    assert_same_rows(leaves, expected)


def test_constant_feature_has_no_split(examples):
    assert best_split_per_feature(examples, ["flat"], "y", 6).first() == (
        "flat",
        None,
        None,
        None,
        None,
    )


@pytest.fixture(scope="module")
def sales(odd_dir):
    """Return the edge-case sales with valid prices, indexed by ID, with a log price and a holdout flag."""
    priced_sales = (
        load_table(odd_dir, "auctions")
        .query("0 < sale_price < 1e300")
        .sort_values(["sale_date", "sales_id"])
    )
    is_latest = (
        np.arange(len(priced_sales)) >= len(priced_sales) - len(priced_sales) // 4
    )
    return priced_sales.assign(
        log_price=np.log(priced_sales.sale_price), is_latest=is_latest
    ).set_index("sales_id")


def test_price_forest_scores_holdout_and_new_data(
    spark, medium_dir, odd_dir, output_dir
):
    scored = auction_forests.price_forest(spark, medium_dir, output_dir).toPandas()
    holdout = (
        load_table(medium_dir, "auctions")
        .sort_values(["sale_date", "sales_id"])
        .tail(1250)
    )
    assert sorted(scored.sales_id) == sorted(holdout.sales_id)
    (scores,) = Run.latest(spark, output_dir).load_json("scores")
    assert (
        0.75
        < r2(scored.prediction, scored.log_price)
        == pytest.approx(scores["valid_r2"])
    )
    new_predictions = auction_forests.predict_prices(
        spark, odd_dir, output_dir
    ).toPandas()
    assert (
        len(new_predictions) == len(load_table(odd_dir, "auctions"))
        and np.isfinite(new_predictions.prediction).all()
    )


def test_bagged_trees_predict_holdout_sales(spark, medium_dir):
    scored = auction_trees.predict_with_bagged_trees(spark, medium_dir).toPandas()
    assert np.stack(scored.tree_predictions).mean(axis=1) == pytest.approx(
        scored.prediction
    )
    assert r2(scored.prediction, scored.log_price) > 0.7


def test_grid_search_scores_every_combination(spark, odd_dir, sales):
    grid = [(2, 1, 100), (5, 1, 100), (5, 3, 50)]
    scores = auction_forests.tune_forest(spark, odd_dir, grid).toPandas()
    assert sorted(scores.iloc[:, :3].itertuples(index=False, name=None)) == grid
    assert (
        set(scores.n_valid) == {sales.is_latest.sum()} and (scores.valid_r2 > 0.3).all()
    )
    variance = np.var(sales[sales.is_latest].log_price)
    assert scores.valid_r2.tolist() == pytest.approx(
        1 - scores.valid_rmse**2 / variance
    )


def test_ensemble_rmse_never_exceeds_mean_tree_rmse(spark, odd_dir):
    curve = (
        auction_forests.tree_count_curve(spark, odd_dir)
        .toPandas()
        .sort_values("n_trees")
    )
    assert (
        curve.n_trees.tolist() == list(range(1, 11))
        and curve.rmse.iloc[0] == curve.tree_rmse.iloc[0]
    )
    assert (curve.rmse <= curve.tree_rmse.expanding().mean()).all() and curve.r2.iloc[
        -1
    ] > 0.5


def test_uncertainty_is_std_of_tree_predictions(spark, odd_dir, output_dir):
    scored = auction_forests.estimate_prediction_uncertainty(
        spark, odd_dir, output_dir
    ).toPandas()
    assert np.stack(scored.tree_predictions).std(axis=1) == pytest.approx(
        scored.prediction_std
    )
    size_groups = scored.groupby("product_size")
    expected = size_groups.prediction_std.transform(
        "mean"
    ) / size_groups.prediction.transform("mean")
    assert scored.size_uncertainty.tolist() == pytest.approx(expected, nan_ok=True)
    reported = [
        record["size_uncertainty"]
        for record in Run.latest(spark, output_dir).load_json("uncertainty_by_size")
    ]
    assert reported == pytest.approx(sorted(expected.dropna().unique(), reverse=True))


def test_out_of_bag_predictions_cover_training_set(spark, odd_dir, sales):
    scored = auction_forests.predict_out_of_bag(
        spark, odd_dir, trees=8, max_depth=4
    ).toPandas()
    assert sorted(scored.sales_id) == sorted(sales.index[~sales.is_latest])
    assert scored.oob_trees.map(len).mean() == pytest.approx(8 / math.e, abs=0.3)
    assert (scored.oob_prediction.isna() == (scored.oob_trees.map(len) == 0)).all()
    assert r2(scored.dropna().oob_prediction, scored.dropna().log_price) > 0.5


def test_selection_keeps_features_above_importance_threshold(spark, odd_dir):
    ranking = (
        auction_forests.select_features(spark, odd_dir).toPandas().set_index("feature")
    )
    assert len(ranking) == 16 and (ranking.kept == (ranking.importance > 0.005)).all()
    assert (
        ranking.importance.sum(),
        ranking[ranking.kept].refit_importance.sum(),
    ) == pytest.approx((1, 1))
    assert ranking.kept["year_made"] and math.isnan(
        ranking.refit_importance["hydraulics_flow"]
    )


def test_ablating_predictive_feature_lowers_score_most(spark, odd_dir):
    scores = auction_forests.run_feature_ablation(
        spark, odd_dir, ["year_made", "machine_id"]
    ).collect()
    changes = {row.dropped: row.change for row in scores}
    assert changes["none"] == 0 and changes["year_made"] < min(0, changes["machine_id"])


def test_one_hot_importance_ranks_individual_categories(spark, odd_dir):
    ranking = (
        auction_forests.compute_one_hot_importance(spark, odd_dir)
        .toPandas()
        .sort_values("place")
    )
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert (
        "product_size" not in set(ranking.feature)
        and ranking.feature.head(10).str.startswith("product_size_").any()
    )


def test_cross_validation_assigns_each_training_row_to_one_fold(spark, odd_dir, sales):
    folds = auction_forests.cross_validate_forest(spark, odd_dir, folds=3).toPandas()
    assert folds.n_rows.sum() == (~sales.is_latest).sum() and np.ptp(folds.n_rows) <= 1
    assert folds.fold_r2.mean() > 0.5


def test_sales_forecast_beats_median_baseline(spark, odd_dir, output_dir):
    store_days = load_table(odd_dir, "store_days").drop_duplicates(
        ["store", "sale_date"]
    )
    labelled = store_days.query("dataset == 'train' and sales > 0")
    is_validation = labelled.sale_date.astype(str).between("2014-08-01", "2014-09-17")
    n_test = len(store_days.query("dataset == 'test' and sales != 0"))
    forecast = retail.forecast_sales(spark, odd_dir, output_dir).toPandas()
    assert forecast.split.value_counts().to_dict() == {
        "valid": is_validation.sum(),
        "test": n_test,
    }
    train_sales = labelled[~is_validation].sales
    assert forecast.predicted_sales.between(train_sales.min(), train_sales.max()).all()
    validation = forecast.query("split == 'valid'")
    rmspe = [
        np.sqrt(((1 - prediction / validation.sales) ** 2).mean())
        for prediction in (validation.predicted_sales, train_sales.median())
    ]
    assert rmspe[0] < 0.5 * rmspe[1]
    output_df = read_as_strings(spark, Run.latest(spark, output_dir).path("forecast"))
    assert (output_df.columns, output_df.count()) == (
        ["test_id", "predicted_sales"],
        n_test,
    )


def test_column_encoding_is_independent_of_table_size(spark, small_dir, large_dir):
    small_features, large_features = (
        auction_forests.EncodedSales.read(spark, data_dir).features
        for data_dir in (small_dir, large_dir)
    )
    assert small_features == large_features


def test_empty_bootstrap_sample_is_resampled(examples):
    single_row_df = examples.where("id = 0")
    (draws,) = single_row_df.select(
        Forest.fit(single_row_df, ["id"], FEATURES, "y", ForestSettings(trees=6)).draws
    ).first()
    assert min(draws) > 0 and len(draws) == 6
