"""Daily retail sales: build a feature table, model input and a sales forecast from four raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    datediff,
    desc,
    exp,
    inline,
    lit,
    log,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StructType

from featurekiln.functions import metrics
from featurekiln.functions.dates import (
    combine_date,
    date_parts,
    iso_week_monday,
    parse_timestamp,
    count_full_periods,
)
from featurekiln.functions.strings import split_part
from featurekiln.functions.values import clip, differs, fill_null, safe_log
from featurekiln.models.forest import Forest, ForestSettings, make_numeric_features
from featurekiln.operators import encoding
from featurekiln.operators.encoding import (
    Categories,
    Standardizer,
    fill_missing,
    target_means,
    with_target_means,
)
from featurekiln.operators.frames import (
    append,
    drop_suffixed,
    materialize,
    ensure_parallelism,
)
from featurekiln.operators.joins import Lookup, audit_missing, join_table
from featurekiln.operators.ordering import top_per_group
from featurekiln.operators.profiling import summarize_columns
from featurekiln.operators.series import calendar_counts, event_features
from featurekiln.session import run_concurrently
from featurekiln.sources.folders import read_csv_folder
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import TABLES, read_table

RAW_TABLES = ("store_days", "stores", "search_trends", "state_weather")
DAY_KEY = ["store", "sale_date"]
# A store's training and test days are separate series, so events do not leak between them.
SERIES_KEY = ["store", "dataset"]
WEEK_KEY = ["sale_year", "sale_week"]

NATIONAL_TREND_FILE = "Chain_ZZ"
# State codes that the trend files spell differently from the store table.
TREND_STATE_MAPPING = {"NI": "HB,NI"}
# Missing start years are filled with UNKNOWN_YEAR; years before FIRST_KNOWN_YEAR are treated as unknown.
UNKNOWN_YEAR, FIRST_KNOWN_YEAR = 1900, 1990
VALIDATION_DATES = ("2014-08-01", "2014-09-17")
DAYS_PER_WEEK = 7
# Upper bound on a neural network's output, as a multiple of the maximum observed log sales.
TARGET_RANGE_MULTIPLIER = 1.2

DAY_COLUMNS = ["dataset", "test_id", "day_of_week", "sales", "promo", "school_holiday"]
CALENDAR_COLUMNS = ["sale_year", "sale_month", "sale_week", "sale_day", "state_holiday"]
STORE_COLUMNS = [
    "store_type",
    "assortment",
    "promo_interval",
    "state",
    "competition_distance",
]
TREND_COLUMNS = ["trend", "trend_national"]
WEATHER_COLUMNS = (
    "max_temp mean_temp min_temp max_humidity mean_humidity min_humidity max_wind mean_wind cloud_cover"
).split()
CONTEXT_COLUMNS = [
    *CALENDAR_COLUMNS,
    *STORE_COLUMNS,
    *TREND_COLUMNS,
    *WEATHER_COLUMNS,
    "weather_events",
]
AGE_COLUMNS = (
    "competition_since_year promo2_since_year competition_days_open competition_months_open promo2_days promo2_weeks"
).split()
# One column per lookup, checked for nulls to detect unmatched rows.
AUDITED_COLUMNS = ["state", "store_type", "trend", "trend_national", "mean_temp"]

# The model's inputs, in the order of the ``cats`` and ``conts`` arrays.
CATEGORICAL_FEATURES = (
    "store day_of_week sale_year sale_month sale_day state_holiday competition_months_open promo2_weeks store_type "
    "assortment promo_interval competition_since_year promo2_since_year state sale_week weather_events promo_fw "
    "promo_bw state_holiday_fw state_holiday_bw school_holiday_fw school_holiday_bw"
).split()
CONTINUOUS_FEATURES = [
    "competition_distance",
    *WEATHER_COLUMNS,
    *TREND_COLUMNS,
    "after_state_holiday",
    "before_state_holiday",
    "promo",
    "school_holiday",
]
SALES_FOREST_SETTINGS = ForestSettings(trees=40, min_leaf=2, feature_share=0.99)


def build_event_flags() -> dict[str, Column]:
    """Build a boolean flag per event type from raw store-day columns. An unknown holiday code counts as a holiday."""
    return {
        "promo": col("promo") != 0,
        "state_holiday": differs("state_holiday", "0"),
        "school_holiday": col("school_holiday") != 0,
    }


def add_event_features(
    days: DataFrame, carried: Sequence[str] = DAY_COLUMNS
) -> DataFrame:
    """Deduplicate store days and add days since and until each event, plus rolling seven-row event counts.

    ``collect_set`` deduplicates rows before the single shuffle, so the number of dates bounds the size of each series.
    """
    value_columns = [
        name
        for name in dict.fromkeys([*DAY_KEY, *carried, *build_event_flags()])
        if name not in SERIES_KEY
    ]
    series = (
        ensure_parallelism(days, *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(collect_set(struct(value_columns)).alias("days"))
    )
    return event_features(
        series.select(*SERIES_KEY, inline("days")),
        SERIES_KEY,
        "sale_date",
        build_event_flags(),
    )


def add_age_features(days: DataFrame) -> DataFrame:
    """Add the ages of the nearest competitor and the ongoing promotion. Expects days already joined to stores."""
    competition_year = fill_null("competition_since_year", UNKNOWN_YEAR)
    promo_year = fill_null("promo2_since_year", UNKNOWN_YEAR)
    with_start_dates = days.withColumns(
        {
            "competition_since_year": competition_year,
            "promo2_since_year": promo_year,
            "competition_since": combine_date(
                competition_year, fill_null("competition_since_month", 1), 15
            ),
            "promo2_since": iso_week_monday(
                promo_year, fill_null("promo2_since_week", 1)
            ),
        }
    )

    def days_since(start_column: str) -> Column:
        elapsed = datediff("sale_date", start_column)
        return when(
            (elapsed > 0) & (col(f"{start_column}_year") >= FIRST_KNOWN_YEAR), elapsed
        ).otherwise(0)

    competition_days = days_since("competition_since")
    promo_days = days_since("promo2_since")
    return with_start_dates.withColumns(
        {
            "competition_days_open": competition_days,
            "competition_months_open": count_full_periods(
                competition_days, 30, most=24
            ),
            "promo2_days": promo_days,
            "promo2_weeks": count_full_periods(promo_days, 7, most=25),
        }
    )


@dataclass(frozen=True)
class RetailData:
    """The four raw retail tables. Rows are deduplicated before joining to prevent join fan-out."""

    store_days: DataFrame
    stores: DataFrame
    search_trends: DataFrame
    state_weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> RetailData:
        return cls(
            *run_concurrently(
                spark,
                [partial(read_table, spark, input_dir, name) for name in RAW_TABLES],
            )
        )

    def _dated_trends(self) -> DataFrame:
        week_start = parse_timestamp(split_part("week_range", " - ", 0), ["yyyy-MM-dd"])
        return (
            self.search_trends.withColumns(
                {"sale_date": week_start, "state": split_part("file_name", "_", 2)}
            )
            .dropna(subset="sale_date")
            .replace(TREND_STATE_MAPPING, subset="state")
            .withColumns(date_parts("sale_date", ["year", "week"]))
        )

    def _weekly_trends(self) -> tuple[DataFrame, DataFrame]:
        """Return the maximum trend per calendar year and ISO week, at state and national level."""
        weekly = self._dated_trends()
        max_trend = F.max("trend").alias("trend")
        national = weekly.filter(col("file_name") == NATIONAL_TREND_FILE)
        return weekly.groupBy("state", *WEEK_KEY).agg(max_trend), national.groupBy(
            WEEK_KEY
        ).agg(max_trend)

    def side_by_side(self) -> DataFrame:
        """Join distinct store days to all raw lookup columns, keeping the first column when names collide."""
        trends = top_per_group(
            self._dated_trends(),
            ["state", *WEEK_KEY],
            [desc("trend"), "file_name", "week_range"],
            1,
        )
        days = self.store_days.distinct().withColumns(
            date_parts("sale_date", ["year", "week"])
        )
        days = join_table(
            join_table(days, self.stores, "store"),
            trends.drop("place"),
            ["state", *WEEK_KEY],
        )
        weather = self.state_weather.distinct().withColumnRenamed(
            "obs_date", "sale_date"
        )
        return drop_suffixed(
            join_table(
                days, weather, ["state_name", "sale_date"], ["file_name", "sale_date"]
            )
        )

    def with_context(self, days: DataFrame) -> DataFrame:
        """Add the calendar, store, trend, weather and age columns to distinct store days."""
        extra_columns = days.drop(*DAY_KEY, *DAY_COLUMNS, "state_holiday").columns
        days = days.withColumns(
            date_parts("sale_date", ["year", "month", "week", "day"])
        )
        days = days.withColumn("state_holiday", build_event_flags()["state_holiday"])
        state_trends, national_trends = self._weekly_trends()
        days = Lookup(days, "store", same_keys=self.store_days).join(self.stores)
        # The national file has a null state, so the null-safe join makes it the fallback for stores without a state.
        days = join_table(days, state_trends, ["state", *WEEK_KEY], match_nulls=True)
        days = join_table(days, national_trends, WEEK_KEY, suffix="_national")
        days = join_table(
            days,
            self.state_weather.distinct(),
            ["state_name", "sale_date"],
            ["file_name", "obs_date"],
        )
        return add_age_features(days).select(
            *DAY_KEY, *DAY_COLUMNS, *CONTEXT_COLUMNS, *AGE_COLUMNS, *extra_columns
        )

    def joined(self) -> DataFrame:
        """Return distinct store days enriched with calendar, store, trend, weather and age columns."""
        days = self.store_days.select(*DAY_KEY, *DAY_COLUMNS, "state_holiday")
        return self.with_context(ensure_parallelism(days.distinct(), *DAY_KEY))

    def features(self) -> DataFrame:
        return filter_trading_days(
            self.with_context(add_event_features(self.store_days))
        )


def filter_trading_days(days: DataFrame) -> DataFrame:
    """Drop days with zero sales. Apply this last so they still count towards event features and row windows."""
    return days.filter(differs("sales", 0))


def _audit_join_nulls(joined: DataFrame) -> DataFrame:
    audit = audit_missing(joined, AUDITED_COLUMNS, "store", by=["dataset"])
    return audit.withColumnsRenamed(
        {"n_rows": "n_days", "n_affected": "n_stores_affected"}
    )


def feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the daily store feature table for training and test days.

    Saves the ``events`` and ``joined`` stages, the ``unmatched`` report, and the ``train_features`` and
    ``test_features`` tables. With ``resume``, an interrupted run continues from its saved stages.
    """
    with Run.start(spark, output_dir, resume) as run:
        events = run.stage(
            "events",
            lambda: add_event_features(read_table(spark, input_dir, "store_days")),
        )
        joined = run.stage(
            "joined", lambda: RetailData.read(spark, input_dir).with_context(events)
        )
        features = filter_trading_days(joined)
        is_training = col("dataset") == "train"
        training, test, _ = run_concurrently(
            spark,
            [
                lambda: run.save("train_features", features.filter(is_training)),
                lambda: run.save("test_features", features.filter(~is_training)),
                lambda: run.report("unmatched", _audit_join_nulls(joined)),
            ],
        )
        return training.unionByName(test)


def build_joined_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each store day with date parts, store attributes, search trends and weather."""
    return (
        RetailData.read(spark, input_dir)
        .joined()
        .select(*DAY_KEY, "dataset", "sales", *CONTEXT_COLUMNS)
    )


def join_raw_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the raw store, trend and weather rows to each store day, to trace a feature back to its source."""
    return RetailData.read(spark, input_dir).side_by_side()


def compute_competition_and_promo_ages(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Compute the time since the nearest competitor opened and the ongoing promotion began, for each store day."""
    days = read_table(spark, input_dir, "store_days").select(*DAY_KEY).distinct()
    with_ages = add_age_features(
        join_table(days, read_table(spark, input_dir, "stores"), "store")
    )
    return with_ages.select(*DAY_KEY, "competition_since", "promo2_since", *AGE_COLUMNS)


def build_event_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute days since and until promotions and holidays, and their trailing and leading seven-row counts."""
    return add_event_features(
        read_table(spark, input_dir, "store_days"), carried=[]
    ).drop("dataset", *build_event_flags())


def count_calendar_week_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count promotions and holidays over the trailing and leading seven calendar days of each store day."""
    days = read_table(spark, input_dir, "store_days")
    return calendar_counts(
        days, SERIES_KEY, "sale_date", build_event_flags(), DAYS_PER_WEEK
    ).drop("dataset")


def audit_joins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the days and stores with nulls after each lookup join, to detect missing data before training."""
    return _audit_join_nulls(RetailData.read(spark, input_dir).joined())


def compute_embedding_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each categorical feature's embedding size from its cardinality in the training set."""
    training = RetailData.read(spark, input_dir).features().filter("dataset = 'train'")
    return encoding.embedding_sizes(training, CATEGORICAL_FEATURES)


def profile_raw_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the four raw tables for exploratory analysis."""
    tables = vars(RetailData.read(spark, input_dir))
    return append(
        summarize_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def build_imputed_features(tables: RetailData) -> DataFrame:
    """Materialize the feature table with missing continuous values filled with 0."""
    return materialize(
        fill_missing(tables.features(), dict.fromkeys(CONTINUOUS_FEATURES, 0.0))
    )


def apply_saved_encoders(run: Run, features: DataFrame) -> DataFrame:
    """Apply a run's category encoding and scaling, adding ``split``, ``log_sales`` and the unencoded ``store_id``."""
    split = (
        when(col("dataset") != "train", "test")
        .when(col("sale_date").between(*VALIDATION_DATES), "valid")
        .otherwise("train")
    )
    labelled = features.withColumns(
        {"store_id": col("store"), "split": split, "log_sales": safe_log("sales")}
    )
    return Categories.load(run).encode(Standardizer.load(run).apply(labelled))


def fit_and_encode_features(run: Run, input_dir: str) -> DataFrame:
    """Fit and save the category encoder and scaler on training days, then apply the saved versions to all days."""
    features = build_imputed_features(RetailData.read(run.spark, input_dir))
    training = features.filter("dataset = 'train'")
    run_concurrently(
        run.spark,
        [
            lambda: Categories.fit(training, CATEGORICAL_FEATURES).save(run),
            lambda: Standardizer.fit(training, CONTINUOUS_FEATURES).save(run),
        ],
    )
    return apply_saved_encoders(run, features)


def assemble_feature_arrays(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Assemble neural network input arrays: category codes in ``cats`` and continuous features in ``conts``."""
    return encoded.select(
        col("store_id").alias("store"),
        "sale_date",
        "split",
        array(*CATEGORICAL_FEATURES).cast("array<bigint>").alias("cats"),
        array(*CONTINUOUS_FEATURES).alias("conts"),
        "log_sales",
        *extra_columns,
    )


def prepare_model_input(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the feature table for a neural network as category codes, standardized features and log sales.

    Saves ``categories``, ``scaling`` and the ``target_range`` report, which leaves headroom above maximum log sales.
    """
    with Run.start(spark, output_dir) as run:
        encoded = fit_and_encode_features(run, input_dir)
        upper_bound = (F.max("log_sales") * TARGET_RANGE_MULTIPLIER).alias("high")
        run.report(
            "target_range",
            encoded.filter("split != 'test'").agg(lit(0.0).alias("low"), upper_bound),
        )
        return assemble_feature_arrays(encoded)


def forecast_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_depth: int | None = None,
    sample_rows: int | None = None,
) -> DataFrame:
    """Forecast daily store sales with a random forest, validated on a held-out date range.

    Saves the ``forest`` and its encoders, the ``scores`` report and the ``forecast`` CSV for test days. Stores are
    target-encoded by mean training log sales, since trees cannot separate thousands of store codes.
    """
    with Run.start(spark, output_dir) as run:
        days = fit_and_encode_features(run, input_dir).filter(
            "dataset = 'test' or dataset = 'train' and sales > 0"
        )
        training = days.filter("split = 'train'")
        global_mean, min_sales, max_sales = training.agg(
            avg("log_sales"), F.min("sales"), F.max("sales")
        ).first()
        store_means = run.save(
            "store_levels",
            target_means(training, "store_id", "log_sales", "store_level"),
        )
        days = materialize(with_target_means(days, store_means, global_mean))
        features = make_numeric_features(
            ["store_level", *CATEGORICAL_FEATURES[1:], *CONTINUOUS_FEATURES]
        )
        settings = replace(
            SALES_FOREST_SETTINGS, max_depth=max_depth, sample_rows=sample_rows
        )
        Forest.fit(
            days.filter("split = 'train'"),
            ["store_id", "sale_date"],
            features,
            "log_sales",
            settings,
        ).save(run)

        predicted_sales = clip(exp("prediction"), min_sales, max_sales).alias(
            "predicted_sales"
        )
        predictions = Forest.load(run).predict(
            ensure_parallelism(days, "store_id", "sale_date")
        )
        forecast = materialize(
            predictions.select(
                col("store_id").alias("store"),
                "sale_date",
                "split",
                "test_id",
                "sales",
                predicted_sales,
            )
        )
        by_split = forecast.filter("split != 'test'").groupBy("split")
        run.report(
            "scores",
            by_split.agg(
                metrics.r2(log("predicted_sales"), log("sales")).alias("r2"),
                metrics.rmspe("predicted_sales", "sales").alias("rmspe"),
            ),
        )
        run.save_csv(
            "forecast",
            forecast.filter("split = 'test'").select("test_id", "predicted_sales"),
        )
        return forecast.filter("split != 'train'")


def merge_weather_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Merge a folder of per-state weather CSVs into one table and save it as the ``state_weather`` CSV.

    Large files are split across tasks, unless ``multi_line`` is set to allow line breaks in quoted fields.
    """
    schema = StructType(TABLES["state_weather"].schema.fields[1:])
    merged = read_csv_folder(spark, input_dir, schema, multi_line=multi_line)
    merged = merged.withColumn("weather_events", nullif("weather_events", lit("")))
    with Run.start(spark, output_dir) as run:
        run.save_csv("state_weather", merged)
    return merged
