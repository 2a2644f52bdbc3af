"""Random forest jobs for auction prices: training, tuning and validation on the latest sales.

By default, trees are fully grown on bootstrap samples the size of the training set. Use ``max_depth`` to limit
their depth and ``sample_rows`` to set the sample size per tree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from featurekiln.functions import metrics
from featurekiln.functions.dates import date_parts
from featurekiln.functions.values import clip
from featurekiln.models import interpretation
from featurekiln.models.forest import Feature, Forest, ForestSettings
from featurekiln.models.interpretation import mean_of_first, tree_spread
from featurekiln.operators.encoding import MISSING_SUFFIX
from featurekiln.operators.frames import (
    append,
    materialize,
    small_frame,
    ensure_parallelism,
)
from featurekiln.operators.joins import join_table
from featurekiln.operators.preparation import FittedPreprocessor, Preprocessor
from featurekiln.operators.sampling import fold_number, shuffle_rows
from featurekiln.plans.auction_tables import (
    ID_COLUMNS,
    NUMERIC_COLUMNS,
    USAGE_BANDS,
    build_time_holdout,
    read_sales,
)
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run

DATE_PARTS = ("year", "dayofyear", "elapsed")
# Categorical columns that use one-vs-rest splits. Machine model names are excluded because their cardinality grows
# with the data; their codes are split numerically, which keeps alphabetically adjacent names together.
NOMINAL_COLUMNS = (
    "usage_band",
    "product_size",
    "enclosure",
    "coupler_system",
    "hydraulics_flow",
)
# Each entry is (number of trees, minimum rows per leaf, percentage of features per split).
TUNING_GRID = (
    (10, 1, 100),
    (20, 1, 100),
    (40, 1, 100),
    (80, 1, 100),
    (40, 3, 100),
    (40, 3, 50),
)


def build_forest_settings(
    max_depth: int | None, sample_rows: int | None, trees: int = 40
) -> ForestSettings:
    return ForestSettings(
        trees,
        min_leaf=3,
        feature_share=0.5,
        max_depth=max_depth,
        sample_rows=sample_rows,
    )


def _build_preprocessing(
    parts: Sequence[str] = DATE_PARTS,
    passthrough_cols: Sequence[str] = (),
    max_indicators: int | None = None,
) -> Preprocessor:
    """Build the preprocessor that converts raw sales into model features."""
    date_features = date_parts("sale_date", parts)
    return Preprocessor(
        target="log_price",
        keep=[*ID_COLUMNS, *passthrough_cols, *date_features],
        skip=["sale_date"],
        prepare=lambda sales: sales.withColumns(date_features),
        orders={"usage_band": USAGE_BANDS},
        always_flag=NUMERIC_COLUMNS,
        max_indicators=max_indicators,
    )


@dataclass(frozen=True)
class EncodedSales:
    """Materialized sales, encoded by a preprocessor fitted on the training split. ``is_latest`` flags the holdout.

    ``raw`` holds the same rows before encoding. The unencoded product size is retained as ``size_name``.
    """

    raw: DataFrame
    rows: DataFrame
    features: list[Feature]
    preparation: FittedPreprocessor
    n_training: int
    n_validation: int

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, **encoding_options
    ) -> EncodedSales:
        """Read and encode the sales, dropping rows without a price."""
        return cls.of(
            read_sales(spark, input_dir).dropna(subset="log_price"), **encoding_options
        )

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        parts: Sequence[str] = DATE_PARTS,
        max_indicators: int | None = None,
    ) -> EncodedSales:
        is_latest, n_training, n_validation = build_time_holdout(sales)
        metadata_cols = {"is_latest": is_latest, "size_name": col("product_size")}
        raw = sales.withColumns(metadata_cols)
        preprocessor = _build_preprocessing(
            parts, list(metadata_cols), max_indicators
        ).fit(raw.filter("not is_latest"))
        encoded = materialize(preprocessor.apply(ensure_parallelism(raw, "sales_id")))

        sources = dict.fromkeys(date_parts("sale_date", parts), "sale_date")
        sources |= {name + MISSING_SUFFIX: name for name in NUMERIC_COLUMNS}
        feature_cols = encoded.drop("log_price", *metadata_cols).columns
        features = [
            Feature(name, sources.get(name, name), name in NOMINAL_COLUMNS)
            for name in feature_cols
        ]
        return cls(raw, encoded, features, preprocessor, n_training, n_validation)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("not is_latest")

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter("is_latest")

    def features_without(self, sources: Sequence[str]) -> list[Feature]:
        return [feature for feature in self.features if feature.source not in sources]

    def fit(
        self, settings: ForestSettings, excluded_sources: Sequence[str] = ()
    ) -> Forest:
        """Fit a log price forest on the training split, omitting features derived from ``excluded_sources``."""
        return Forest.fit(
            self.training,
            ["sales_id"],
            self.features_without(excluded_sources),
            "log_price",
            settings,
        )

    def validation_r2(self, forest: Forest) -> float | None:
        return (
            forest.predict(self.validation)
            .agg(metrics.r2("prediction", "log_price"))
            .first()[0]
        )


def build_split_metrics(prediction_col: str) -> list[Column]:
    """Build aggregate expressions for the row count, RMSE and R2 of the training and validation splits."""
    targets = {
        split: when(col("is_latest") == is_latest, col("log_price"))
        for split, is_latest in (("train", False), ("valid", True))
    }
    return [
        *[count(target).alias(f"n_{split}") for split, target in targets.items()],
        *[
            metrics.rmse(prediction_col, target).alias(f"{split}_rmse")
            for split, target in targets.items()
        ],
        *[
            metrics.r2(prediction_col, target).alias(f"{split}_r2")
            for split, target in targets.items()
        ],
    ]


def build_oob_metrics() -> list[Column]:
    """Build aggregate expressions for the RMSE and R2 of the training rows that have an ``oob_prediction``."""
    target = when(
        ~col("is_latest") & col("oob_prediction").isNotNull(), col("log_price")
    )
    metric_args = "oob_prediction", target
    return [
        metrics.rmse(*metric_args).alias("oob_rmse"),
        metrics.r2(*metric_args).alias("oob_r2"),
    ]


def _predict_with_saved_model(
    run: Run, encoded: DataFrame, *extra_cols: str
) -> DataFrame:
    # Rounding errors can push the mean of the leaf values outside the training target range.
    clipped = clip("prediction", *run.load_json("target_range"))
    return (
        Forest.load(run)
        .predict(encoded)
        .select("sales_id", "log_price", clipped.alias("prediction"), *extra_cols)
    )


def price_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int = 40,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Train a random forest on log prices and score the latest sales with the saved model.

    Saves the ``forest`` and its fitted encoders for ``predict_prices``, and writes the ``scores`` report.
    """
    sales = EncodedSales.read(spark, input_dir)
    target_range = sales.training.agg(F.min("log_price"), F.max("log_price"))
    with Run.start(spark, output_dir) as run:
        run_concurrently(
            spark,
            [
                lambda: sales.fit(
                    build_forest_settings(max_depth, sample_rows, trees)
                ).save(run),
                lambda: sales.preparation.save(run),
                lambda: run.save_json("target_range", list(target_range.first())),
            ],
        )
        scored = materialize(_predict_with_saved_model(run, sales.rows, "is_latest"))
        run.report("scores", scored.agg(*build_split_metrics("prediction")))
    return scored.filter("is_latest").drop("is_latest")


def predict_prices(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Predict log prices for labelled or unlabelled sales using the latest ``price_forest`` model in ``model_dir``."""
    run = Run.latest(spark, model_dir)
    return _predict_with_saved_model(
        run, _build_preprocessing().load(run).apply(read_sales(spark, input_dir))
    )


def tune_forest(
    spark: SparkSession,
    input_dir: str,
    grid: Sequence[tuple[int, int, int]] = TUNING_GRID,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Run a grid search over forest hyperparameters and return the training and validation metrics.

    Trees are trained independently, so a smaller forest is a prefix of a larger one. Configurations that
    differ only in the number of trees share one fit.
    """
    sales = EncodedSales.read(spark, input_dir)
    tree_counts_by_params = defaultdict(list)
    for n_trees, min_leaf, feature_pct in grid:
        tree_counts_by_params[min_leaf, feature_pct].append(n_trees)

    def fit_and_score(min_leaf: int, feature_pct: int) -> DataFrame:
        tree_counts = tree_counts_by_params[min_leaf, feature_pct]
        forest = sales.fit(
            ForestSettings(
                max(tree_counts), min_leaf, feature_pct / 100, max_depth, sample_rows
            )
        )
        if len(tree_counts) == 1:
            scored = forest.predict(sales.rows).withColumn(
                "n_trees", lit(tree_counts[0])
            )
        else:
            scored = forest.predict_each(sales.rows).withColumn(
                "n_trees", explode(lit(tree_counts))
            )
            scored = scored.withColumn(
                "prediction", mean_of_first("tree_predictions", col("n_trees"))
            )
        param_cols = [
            "n_trees",
            lit(min_leaf).alias("min_leaf"),
            lit(feature_pct).alias("feature_pct"),
        ]
        return materialize(
            scored.groupBy(*param_cols).agg(*build_split_metrics("prediction"))
        )

    return append(
        run_concurrently(
            spark, [partial(fit_and_score, *params) for params in tree_counts_by_params]
        )
    )


def tree_count_curve(
    spark: SparkSession,
    input_dir: str,
    trees: int = 10,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Compute validation error by number of trees, to help choose the forest size."""
    sales = EncodedSales.read(spark, input_dir)
    forest = sales.fit(
        ForestSettings(trees, max_depth=max_depth, sample_rows=sample_rows)
    )
    curve = interpretation.tree_count_curve(forest, sales.validation, "log_price")
    return curve.withColumnRenamed("n_rows", "n_valid")


def estimate_prediction_uncertainty(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Estimate uncertainty per sale and per product size from the standard deviation of the tree predictions.

    Writes the ``uncertainty_by_size`` report, sorted by descending uncertainty.
    """
    sales = EncodedSales.read(spark, input_dir)
    scored = materialize(
        sales.fit(build_forest_settings(max_depth, sample_rows))
        .predict_each(sales.validation)
        .select(
            "sales_id",
            col("size_name").alias("product_size"),
            "log_price",
            "tree_predictions",
        )
        .withColumn(
            "prediction", mean_of_first("tree_predictions", size("tree_predictions"))
        )
        .withColumn("prediction_std", tree_spread("tree_predictions", "prediction"))
    )
    size_stats = materialize(
        scored.dropna(subset="product_size")
        .groupBy("product_size")
        .agg(
            count("*").alias("size_rows"),
            *[
                avg(name).alias(f"mean_{name}")
                for name in ("log_price", "prediction", "prediction_std")
            ],
            try_divide(avg("prediction_std"), avg("prediction")).alias(
                "size_uncertainty"
            ),
        )
    )
    with Run.start(spark, output_dir) as run:
        run.report(
            "uncertainty_by_size",
            size_stats.orderBy(desc("size_uncertainty"), "product_size"),
        )
    return join_table(
        scored, size_stats.select("product_size", "size_rows", "size_uncertainty")
    )


def predict_out_of_bag(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int = 40,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Compute out-of-bag predictions for the training sales, which evaluate the forest without a holdout set.

    Writes the ``scores`` report. A validation R2 well below the out-of-bag R2 indicates drift rather than overfitting.
    """
    sales = EncodedSales.read(spark, input_dir)
    scored = sales.fit(
        build_forest_settings(max_depth, sample_rows, trees)
    ).predict_out_of_bag(sales.rows)
    columns = ["sales_id", "log_price", "oob_trees", "oob_prediction"]
    scored = materialize(scored.select(*columns, "prediction", "is_latest"))
    with Run.start(spark, output_dir) as run:
        run.report(
            "scores",
            scored.agg(*build_oob_metrics(), *build_split_metrics("prediction")),
        )
    return scored.filter("not is_latest").drop("prediction", "is_latest")


def select_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.005,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Select the raw columns whose feature importance exceeds ``threshold`` and refit on only those.

    Writes the ``scores`` report with the validation R2 before and after selection.
    """
    sales = EncodedSales.read(spark, input_dir)
    forest = sales.fit(build_forest_settings(max_depth, sample_rows))
    importances = forest.importances()
    dropped = [
        source for source, importance in importances.items() if importance <= threshold
    ]
    refit, r2_before = run_concurrently(
        spark,
        [
            partial(sales.fit, forest.settings, dropped),
            partial(sales.validation_r2, forest),
        ],
    )
    new_importances, r2_after = run_concurrently(
        spark, [refit.importances, partial(sales.validation_r2, refit)]
    )
    with Run.start(spark, output_dir) as run:
        run.report("scores", {"r2_before": r2_before, "r2_after": r2_after})
    rows = [
        (name, value, name in new_importances, new_importances.get(name))
        for name, value in importances.items()
    ]
    return small_frame(
        spark,
        rows,
        "feature string, importance double, kept boolean, refit_importance double",
    )


def run_feature_ablation(
    spark: SparkSession,
    input_dir: str,
    candidates: Sequence[str] = (
        "sales_id",
        "sale_date",
        "machine_id",
        "year_made",
        "base_model",
        "model_desc",
    ),
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Refit without each redundant or time-dependent candidate column and return the change in validation R2."""
    sales = EncodedSales.read(spark, input_dir)

    def score_without(source: str) -> float | None:
        return sales.validation_r2(
            sales.fit(build_forest_settings(max_depth, sample_rows), [source])
        )

    dropped = ["none", *candidates]
    scores = run_concurrently(
        spark, [partial(score_without, source) for source in dropped]
    )
    scores_df = small_frame(
        spark, zip(dropped, scores), "dropped string, valid_r2 double"
    )
    return scores_df.withColumn("change", col("valid_r2") - lit(scores[0]))


def compute_one_hot_importance(
    spark: SparkSession,
    input_dir: str,
    max_indicators: int = 7,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Rank features after one-hot encoding low-cardinality columns, to show the importance of individual categories."""
    importances = (
        EncodedSales.read(spark, input_dir, max_indicators=max_indicators)
        .fit(build_forest_settings(max_depth, sample_rows))
        .importances()
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (rank, feature, importances[feature])
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return small_frame(spark, rows, "place int, feature string, importance double")


def cross_validate_forest(
    spark: SparkSession,
    input_dir: str,
    folds: int = 5,
    trees: int = 10,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Cross-validate on random folds of the training sales, scoring each forest on its fold and on the latest sales.

    Higher fold scores indicate that random validation overestimates the model's performance on future data.
    """
    sales = EncodedSales.read(spark, input_dir)
    shuffled_df = shuffle_rows(sales.training, ["sales_id"], "fold").rows
    folds_df = shuffled_df.withColumn("fold", fold_number("fold", folds))
    settings = build_forest_settings(max_depth, sample_rows, trees)

    def score_fold(fold: int) -> tuple:
        is_holdout = col("fold") == fold
        forest = Forest.fit(
            folds_df.filter(~is_holdout),
            ["sales_id"],
            sales.features,
            "log_price",
            settings,
        )
        predictions = forest.predict(folds_df.filter(is_holdout))
        n_rows, fold_r2 = predictions.agg(
            count("*"), metrics.r2("prediction", "log_price")
        ).first()
        return fold, n_rows, fold_r2, sales.validation_r2(forest)

    scores = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(folds)]
    )
    return small_frame(
        spark, scores, "fold int, n_rows bigint, fold_r2 double, latest_r2 double"
    )
