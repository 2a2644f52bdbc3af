"""Ingestion, preprocessing and feature tables for used-machinery auction sales."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    nanvl,
    nullif,
    sqrt,
    stddev_samp,
    year,
)

from featurekiln.functions.dates import date_parts
from featurekiln.functions.values import (
    clip,
    constant,
    fill_null,
    finite_or_null,
    safe_log,
)
from featurekiln.operators.correlation import average_linkage, rank_correlations
from featurekiln.operators.encoding import Categories, Standardizer, fill_missing
from featurekiln.operators.frames import materialize, small_frame, ensure_parallelism
from featurekiln.operators.preparation import Preprocessor
from featurekiln.operators.profiling import medians
from featurekiln.operators.sampling import is_among_last
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import is_text_table, read_table

ID_COLUMNS = ["sales_id", "machine_id", "model_id"]
NUMERIC_COLUMNS = ["auctioneer", "year_made", "machine_hours"]
TEXT_COLUMNS = (
    "usage_band model_desc base_model secondary_desc model_descriptor product_size enclosure coupler_system "
    "hydraulics_flow"
).split()
# Ordered by category code.
USAGE_BANDS = ["High", "Medium", "Low"]
TIME_ORDER_COLUMNS = ["sale_date", "sales_id"]
MAX_HOLDOUT_ROWS = 12_000
# year_made <= LAST_PLACEHOLDER_YEAR means 'unknown'. Age calculations clip year_made to at least EARLIEST_YEAR_MADE.
LAST_PLACEHOLDER_YEAR = 1930
EARLIEST_YEAR_MADE = 1950


def read_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all sales, replacing the price with ``log_price`` (null unless the price is finite and positive)."""
    sales = read_table(spark, input_dir, "auctions")
    if is_text_table(spark, input_dir, "auctions"):
        sales = materialize(sales)
    return sales.withColumn("sale_price", safe_log("sale_price")).withColumnRenamed(
        "sale_price", "log_price"
    )


def build_time_holdout(sales: DataFrame) -> tuple[Column, int, int]:
    """Return a holdout predicate for the latest sales (at most 25%), plus the training and holdout row counts."""
    n_rows = sales.count()
    n_holdout = min(MAX_HOLDOUT_ROWS, n_rows // 4)
    return (
        is_among_last(sales, TIME_ORDER_COLUMNS, n_holdout, n_rows),
        n_rows - n_holdout,
        n_holdout,
    )


def machine_age() -> Column:
    return year("sale_date") - clip("year_made", low=EARLIEST_YEAR_MADE)


def ingest_raw_auctions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw auction file into the typed ``auctions`` table so it is parsed and validated only once.

    Dates may be month-first and codes may end in '.0'. NaN and empty strings become null. A record with the wrong
    number of fields, or an unparseable date or number, fails the job.
    """
    sales = read_table(spark, input_dir, "auctions")
    cleaned_columns = {
        name: nanvl(name, lit(None))
        for name, dtype in sales.dtypes
        if dtype == "double"
    }
    cleaned_columns |= {name: nullif(name, lit("")) for name in TEXT_COLUMNS}
    with Run.start(spark, output_dir) as run:
        return run.save("auctions", sales.withColumns(cleaned_columns))


def preprocess_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    skip: Sequence[str] = (),
    keep: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Convert raw sales to an all-numeric table with log price, date parts, category codes and imputed values.

    ``skip`` drops columns, ``keep`` passes them through unchanged and ``prepare`` is a custom transform
    applied before encoding. Saves the fitted encoders and the ``prepared`` table.
    """
    date_features = date_parts("sale_date", flag_prefix="")
    sales = read_sales(spark, input_dir).withColumns(date_features)
    passthrough_columns = [
        name
        for name in ("sales_id", "log_price", *ID_COLUMNS[1:], *keep, *date_features)
        if name not in skip
    ]
    preprocessor = Preprocessor(
        keep=list(dict.fromkeys(passthrough_columns)),
        skip=[name for name in ("sale_date", *skip) if name not in keep],
        prepare=prepare,
        orders={"usage_band": USAGE_BANDS},
        always_flag=NUMERIC_COLUMNS,
    )
    with Run.start(spark, output_dir) as run:
        fitted = preprocessor.fit(sales)
        prepared = fitted.apply(ensure_parallelism(sales, "sales_id"))
        trailing_columns = [
            name
            for name in (*fitted.categories.sizes, *date_features)
            if name in prepared.columns
        ]
        prepared = prepared.select(
            *[name for name in prepared.columns if name not in trailing_columns],
            *trailing_columns,
        )
        return run_concurrently(
            spark, [lambda: run.save("prepared", prepared), lambda: fitted.save(run)]
        )[0]


def encode_holdout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the holdout set, fitting imputation, scaling and category codes on earlier sales to avoid leakage.

    Returns one row per sale and feature. Saves the fitted encoders, then reloads them to encode the holdout set.
    """
    sales = read_sales(spark, input_dir)
    is_holdout, _, _ = build_time_holdout(sales)
    columns = ["sales_id", *NUMERIC_COLUMNS, *TEXT_COLUMNS]
    training = sales.filter(~is_holdout).select(columns)
    holdout = sales.filter(is_holdout).select(columns)
    preprocessor = Preprocessor(keep=["sales_id"], scale=True)
    with Run.start(spark, output_dir) as run:
        preprocessor.fit(training).save(run)
        encoded = preprocessor.load(run).apply(holdout)
    return encoded.unpivot("sales_id", None, "feature", "value")


def one_hot_encode_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_cardinality: int = 7,
) -> DataFrame:
    """One-hot encode low-cardinality text columns and ordinal-encode the rest. Saves ``indicator_names``."""
    sales = read_sales(spark, input_dir).select("sales_id", *TEXT_COLUMNS)
    categories = Categories.fit(sales, TEXT_COLUMNS)
    indicators = {
        name: categories.indicators(name)
        for name, size in categories.sizes.items()
        if size <= max_cardinality
    }
    labels = {name: [label for label, _ in pairs] for name, pairs in indicators.items()}
    with Run.start(spark, output_dir) as run:
        run.save_json(
            "indicator_names", [label for names in labels.values() for label in names]
        )

    # Null has code 0 but its indicator comes last, so rotate the labels before indexing by code.
    active_labels = [
        constant([names[-1], *names[:-1]], "array<string>")[col(name)]
        for name, names in labels.items()
    ]
    return categories.encode(sales).select(
        "sales_id",
        array(*[expr for pairs in indicators.values() for _, expr in pairs])
        .cast("array<int>")
        .alias("indicators"),
        array(*active_labels).cast("array<string>").alias("hot_names"),
        array(*[name for name in TEXT_COLUMNS if name not in indicators])
        .cast("array<int>")
        .alias("codes"),
    )


def prepare_network_inputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare neural network inputs, imputing missing values with an out-of-range sentinel or a dedicated category.

    Saves ``gap_values``, ``scaling`` and ``categories``.
    """
    sales = read_sales(spark, input_dir).withColumns(
        {name: fill_null(name, "#NA#") for name in TEXT_COLUMNS}
    )
    sentinels = sales.agg(
        *[
            (fill_null(F.max(finite_or_null(name)), 0.0) + 100).alias(name)
            for name in NUMERIC_COLUMNS
        ]
    )
    fill_values = sentinels.first().asDict()
    sales = fill_missing(sales, fill_values)
    scaler, categories = run_concurrently(
        spark,
        [
            lambda: Standardizer.fit(sales, NUMERIC_COLUMNS),
            lambda: Categories.fit(sales, TEXT_COLUMNS),
        ],
    )
    with Run.start(spark, output_dir) as run:
        run.save_json("gap_values", fill_values)
        scaler.save(run)
        categories.save(run)
    return categories.encode(scaler.apply(sales)).select(
        "sales_id",
        array(*NUMERIC_COLUMNS).alias("conts"),
        array(*[col(name) - 1 for name in TEXT_COLUMNS]).alias("cats"),
    )


def compute_rank_correlation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute pairwise rank correlations and flag redundant features.

    Saves the ``redundant_partners`` and ``merge_order`` reports; the latter lists dendrogram merges (distance 1 - rho).
    """
    sales = read_sales(spark, input_dir).drop("log_price")
    sales = fill_missing(sales, medians(sales, NUMERIC_COLUMNS))
    sales = sales.withColumns({"sale_year": year("sale_date"), "age": machine_age()})
    features = sales.columns
    rho = rank_correlations(ensure_parallelism(sales, "sales_id")).round(4)

    pairs = [
        (
            features[i],
            features[j],
            None if np.isnan(value := float(rho[i, j])) else value,
            value > threshold,
        )
        for i, j in permutations(range(len(features)), 2)
    ]
    merges = average_linkage(features, 1 - np.nan_to_num(rho))
    with Run.start(spark, output_dir) as run:
        correlated = {
            name: [
                right
                for left, right, _, redundant in pairs
                if left == name and redundant
            ]
            for name in features
        }
        run.report("redundant_partners", correlated)
        run.report(
            "merge_order",
            [dict(zip(("one", "other", "distance"), merge)) for merge in merges],
        )
    return small_frame(
        spark,
        pairs,
        "feature string, other_feature string, rho double, redundant boolean",
    )


def summarize_price_by_year_made(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate raw prices by year of manufacture: the unadjusted trend that partial dependence is meant to correct."""
    sales = read_table(spark, input_dir, "auctions").filter(
        col("year_made") > LAST_PLACEHOLDER_YEAR
    )
    valid_sales = sales.filter(safe_log("sale_price").isNotNull())
    return valid_sales.groupBy("year_made").agg(
        count("*").alias("n_sales"),
        avg("sale_price").alias("mean_price"),
        (stddev_samp("sale_price") / sqrt(count("*"))).alias("standard_error"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        avg(machine_age()).alias("mean_age"),
    )
