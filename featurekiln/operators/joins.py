"""Fact-to-lookup joins: broadcast the lookup table if it fits, otherwise shuffle and salt hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from featurekiln.functions.values import fill_null
from featurekiln.operators.frames import estimated_bytes, materialize, small_frame
from featurekiln.session import get_max_group_rows, get_shuffle_partitions

# Hot key detection samples at a rate that yields about this many rows for a key at the per-task row limit.
SAMPLED_ROWS_PER_TASK = 100
BYTES_PER_ENTRY = 12
# The planner reports a stored table's compressed size; its in-memory size is larger by roughly this factor.
DECOMPRESSION_FACTOR = 3

Keys = str | Sequence[str]


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fits_broadcast(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``, by its planned or a given size."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        DECOMPRESSION_FACTOR * estimated_bytes(df) if n_bytes is None else n_bytes
    ) <= threshold


class Lookup:
    """A fact table prepared for repeated joins on the same keys. Hot key detection runs at most once.

    ``same_keys`` is a cheaper DataFrame to scan with the same key values, such as the table before other joins.
    ``sizes`` skips sampling entirely: it is a materialized table of the key columns followed by approximate row counts.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: Keys,
        match_nulls: bool = False,
        same_keys: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ):
        self.facts = facts
        self.sizes = sizes
        self.same_keys = facts if same_keys is None else same_keys
        self.keys = _as_key_list(keys)
        self.match_nulls = match_nulls
        self._table_keys = [f"_key_{index}" for index in range(len(self.keys))]

    def join(
        self,
        table: DataFrame,
        table_keys: Keys | None = None,
        how: str = "left",
        suffix: str = "_y",
        table_bytes: int | None = None,
    ) -> DataFrame:
        """See ``join_table``. ``table_bytes`` is a size hint for a table that has not been computed yet."""
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(
                f"A lookup is 'left', 'inner', 'semi' or 'anti', not {how!r}."
            )
        table_keys = _as_key_list(table_keys or self.keys)
        shared_keys = {
            right
            for left, right in zip(self.keys, table_keys, strict=True)
            if left == right
        }
        fact_columns = set(self.facts.columns)
        value_columns = [
            name
            for name in table.columns
            if name not in shared_keys and how in ("left", "inner")
        ]
        table = table.select(
            *[
                col(name).alias(alias)
                for name, alias in zip(table_keys, self._table_keys)
            ],
            *[
                col(name).alias(name + suffix if name in fact_columns else name)
                for name in value_columns
            ],
        )
        if fits_broadcast(table, table_bytes):
            joined = self.facts.join(broadcast(table), self._conditions(), how)
        elif self._hot_keys:
            joined = self._salted_join(table, how)
        else:
            joined = self.facts.join(table, self._conditions(), how)
        return joined.drop(*self._table_keys)

    def _conditions(self) -> list[Column]:
        key_pairs = [
            (col(left), col(right)) for left, right in zip(self.keys, self._table_keys)
        ]
        return [
            left.eqNullSafe(right) if self.match_nulls else left == right
            for left, right in key_pairs
        ]

    @cached_property
    def _hot_keys(self) -> list[tuple[int, int]]:
        """The hash and salt count of each hot key.

        Capped at one key per shuffle partition, since any further key has fewer rows than an average partition.
        """
        spark = self.facts.sparkSession
        max_rows = get_max_group_rows(spark)
        n_partitions = get_shuffle_partitions(spark)
        if self.sizes is None:
            fraction = min(1.0, SAMPLED_ROWS_PER_TASK / max_rows)
            counts = (
                self.same_keys.sample(fraction, seed=0)
                .groupBy(xxhash64(*self.keys))
                .count()
            )
        else:
            fraction, counts = 1.0, self.sizes.select(
                xxhash64(*self.keys), col(self.sizes.columns[-1]).alias("count")
            )
        hot_keys = (
            counts.filter(col("count") > max_rows * fraction)
            .orderBy(desc("count"))
            .limit(n_partitions)
            .collect()
        )
        return [
            (key_hash, min(n_partitions, math.ceil(count / fraction / max_rows)))
            for key_hash, count in hot_keys
        ]

    def _salted_join(self, table: DataFrame, how: str) -> DataFrame:
        """Join with hot keys salted, replicating the matching lookup rows once per salt."""
        hot_keys = broadcast(
            small_frame(
                self.facts.sparkSession, self._hot_keys, "_hot_key bigint, _salts int"
            )
        )

        def with_salt(
            df: DataFrame, keys: list[Column], name: str, salt: Column
        ) -> DataFrame:
            joined = df.join(hot_keys, xxhash64(*keys) == col("_hot_key"), "left")
            return joined.withColumn(name, salt).drop("_hot_key", "_salts")

        # Derive the salt from row content only, so partitioning is deterministic across task retries.
        hashable_columns = [
            name for name, dtype in self.facts.dtypes if "map<" not in dtype
        ]
        n_salts = fill_null("_salts", 1)
        salted = with_salt(
            self.facts,
            [col(key) for key in self.keys],
            "_salt",
            pmod(F.hash(*hashable_columns), n_salts),
        )
        typed_keys = [
            col(right).try_cast(self.facts.schema[left].dataType)
            for left, right in zip(self.keys, self._table_keys)
        ]
        replicated = with_salt(
            table, typed_keys, "_copy", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(
            replicated, [*self._conditions(), col("_salt") == col("_copy")], how
        ).drop("_salt", "_copy")


def join_table(
    facts: DataFrame,
    table: DataFrame,
    keys: Keys | None = None,
    table_keys: Keys | None = None,
    how: str = "left",
    suffix: str = "_y",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``table`` to ``facts`` on ``keys``, which default to all shared column names.

    Columns in ``facts`` keep their names; conflicting columns in ``table`` get ``suffix``. A join key with the same
    name on both sides appears once; otherwise both are kept. ``match_nulls`` enables null-safe key comparison.
    Materialize ``table`` first if it is a small aggregate of a large one, so its actual size drives the join strategy.
    """
    keys = keys or [name for name in facts.columns if name in table.columns]
    if not keys:
        raise ValueError("The two tables share no column to join on.")
    return Lookup(facts, keys, match_nulls).join(table, table_keys, how, suffix)


def map_column_values(
    df: DataFrame, mappings: DataFrame, table_bytes: Mapping[str, int]
) -> DataFrame:
    """Replace values in several columns using one materialized mapping table. Unmapped values become null.

    ``mappings`` has three columns: column name, source value as a string, and replacement. ``table_bytes`` gives the
    columns to map and the size of each one's entries, so only high-cardinality columns require a shuffle.
    """
    column_name, value, replacement = map(col, mappings.columns)
    mapped = df
    for name in sorted(table_bytes, key=table_bytes.get, reverse=True):
        join_key = value.try_cast(df.schema[name].dataType).alias(name)
        table = mappings.filter(column_name == name).select(
            join_key, replacement.alias(f"_new_{name}")
        )
        mapped = Lookup(mapped, name, same_keys=df).join(
            table, table_bytes=table_bytes[name]
        )
    return mapped.withColumns(
        {name: col(f"_new_{name}") for name in table_bytes}
    ).select(df.columns)


def entry_bytes(value: Column) -> Column:
    """Return an aggregate that estimates the size of ``map_column_values`` entries from their string values."""
    return F.sum(fill_null(octet_length(value), 0) + BYTES_PER_ENTRY)


def _distinct_keys(df: DataFrame, keys: Keys) -> DataFrame:
    return materialize(df.select(*_as_key_list(keys)).dropna().distinct())


def semi_join(facts: DataFrame, members: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key exists in ``members``. Null keys never match."""
    return join_table(facts, _distinct_keys(members, keys), keys, how="semi")


def anti_join(facts: DataFrame, members: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key does not exist in ``members``. Null keys never match."""
    return join_table(facts, _distinct_keys(members, keys), keys, how="anti")


def flag_members(
    facts: DataFrame, members: DataFrame, keys: Keys, name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members``."""
    flags = _distinct_keys(members, keys).withColumn(name, lit(True))
    return join_table(facts, flags, keys).withColumn(name, fill_null(name, False))


def audit_missing(
    joined: DataFrame, columns: Sequence[str], entity_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls and affected entities after a left join, per group and ``checked_column``."""
    per_entity = joined.groupBy(*by, entity_key).agg(
        F.count("*").alias("n_rows"),
        *[count_if(isnull(name)).alias(name) for name in columns],
    )
    return (
        per_entity.unpivot(
            [*by, "n_rows"], list(columns), "checked_column", "n_missing"
        )
        .groupBy(*by, "checked_column")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_missing").alias("n_missing"),
            count_if(col("n_missing") > 0).alias("n_affected"),
        )
    )
