"""Joins that handle data skew by salting hot keys.

Aggregations need no salting: Spark partially aggregates before the shuffle. Joins do, because
adaptive query execution cannot split a skewed partition whose other side comes directly from an
aggregate, which is the usual plan here. A hot key's rows are therefore spread over several salt
buckets (slices), and the other side's rows for that key are replicated to every slice. The choice
of hot keys affects only a join's performance, never its result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from colophon.operators.bloom import BloomFilter
from colophon.workspace import checkpoint_counted, checkpoint_measured

ROWS_PER_SLICE = 50_000
# Caps the hot-key broadcast. Any key past this limit has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

SLICE = "_slice"

_SAMPLES_PER_SLICE = 100
# Above this false positive rate, a Bloom filter is not worth the extra scan.
_MAX_FILTER_ERROR_RATE = 0.5
_SLICEABLE_JOINS = ("inner", "left", "left_semi", "left_anti")

Keys = str | Sequence[str]


def as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of slices that each needs.

    Keys are identified by the hash of their values, so the hot ids found in one column apply to
    any other column of the same type. ``slices`` is None when no key is hot.
    """

    slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, on: Keys, n_rows: int | None = None) -> "HotKeys":
        """Estimate the hot values of the join key ``on``.

        Unless ``n_rows`` shows that all rows fit in one slice, this runs a job, so ``df`` should
        be cheap to evaluate: a scan or a checkpoint.
        """
        if n_rows is not None and n_rows <= ROWS_PER_SLICE:
            return cls()
        return cls.among(df, array(xxhash64(*as_list(on))))

    @classmethod
    def among(cls, df: DataFrame, key_hashes: Column) -> "HotKeys":
        """Estimate hot keys by sampling from an array column of ``xxhash64`` key hashes."""
        fraction = min(1.0, _SAMPLES_PER_SLICE / ROWS_PER_SLICE)
        return cls._hottest(
            df.select(explode(key_hashes).alias("_key_hash"))
            .sample(fraction, seed=0)
            .groupBy("_key_hash")
            .agg(ceil(count("*") / (fraction * ROWS_PER_SLICE)).alias("_n_slices"))
            .filter(col("_n_slices") > 1)
        )

    @classmethod
    def counted(cls, key_counts: DataFrame, on: Keys, size: str) -> "HotKeys":
        """Find hot keys from a materialized table with one row per key and its row count."""
        n_slices = ceil(col(size) / ROWS_PER_SLICE).alias("_n_slices")
        hot_keys = key_counts.filter(col(size) > ROWS_PER_SLICE)
        return cls._hottest(
            hot_keys.select(xxhash64(*as_list(on)).alias("_key_hash"), n_slices)
        )

    @classmethod
    def _hottest(cls, slices: DataFrame) -> "HotKeys":
        top_keys, n_hot = checkpoint_counted(
            slices.orderBy(desc("_n_slices")).limit(MAX_HOT_KEYS)
        )
        return cls(top_keys if n_hot else None)

    def keys(self, on: Keys) -> list[str]:
        """Return the join keys, including the salt column if any key is hot."""
        return as_list(on) if self.slices is None else [*as_list(on), SLICE]

    def scatter(self, facts: DataFrame, on: Keys) -> DataFrame:
        """Salt each row by assigning it to one slice of its key.

        Hashing the content spreads distinct rows, and hashing the input partition id spreads exact
        duplicates. Unlike a random salt, both are deterministic across task retries.
        """
        row_hash = xxhash64(spark_partition_id(), *facts.columns)
        salt = when(
            col("_n_slices").isNotNull(), pmod(row_hash, "_n_slices")
        ).otherwise(0)
        return self._with_slice(facts, as_list(on), salt)

    def replicate(self, lookup: DataFrame, on: Keys) -> DataFrame:
        """Replicate each row to every slice of its key."""
        return self._in_every_slice(lookup, as_list(on))

    def join(
        self, facts: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
    ) -> DataFrame:
        """Return ``facts.join(lookup, on, how)``, salting the hot keys of ``facts``."""
        if how not in _SLICEABLE_JOINS:
            raise ValueError(
                f"A {how} join would repeat the unmatched rows of the copied side."
            )
        if self.slices is None:
            return facts.join(lookup, as_list(on), how)
        # Equal numbers of different widths match in a join but hash differently, so cast first.
        key_fields = facts.select(*as_list(on)).schema.toNullable()
        key = [col(field.name).try_cast(field.dataType) for field in key_fields]
        joined = self.scatter(facts, on).join(
            self._in_every_slice(lookup, key), self.keys(on), how
        )
        return joined.drop(SLICE)

    def _in_every_slice(self, df: DataFrame, key: list[Column | str]) -> DataFrame:
        salts = sequence(lit(0), coalesce("_n_slices", lit(1)) - 1)
        return self._with_slice(df, key, explode(salts))

    def _with_slice(
        self, df: DataFrame, key: list[Column | str], number: Column
    ) -> DataFrame:
        if self.slices is None:
            return df
        return (
            df.withColumn("_key_hash", xxhash64(*key))
            .join(broadcast(self.slices), "_key_hash", "left")
            .select(*df.columns, number.alias(SLICE))
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``facts`` and salt them in the join. Evaluates ``facts`` twice."""
    return HotKeys.of(facts, on).join(facts, lookup, on, how)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table and its estimated size, which is usually small but unbounded."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        row_bytes = octet_length(struct(*df.columns).cast("string")) + 8 * len(
            df.columns
        )
        checkpointed, n_bytes = checkpoint_measured(df, F.sum(row_bytes))
        # limit(0) tells the optimizer that this side is empty, so it can eliminate the join.
        return cls(checkpointed if n_bytes else checkpointed.limit(0), n_bytes)

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    def renamed(self, *columns: str) -> "Lookup":
        return Lookup(self.rows.toDF(*columns), self.n_bytes)

    def join_onto(self, facts: DataFrame, on: Keys, how: str = "inner") -> DataFrame:
        """Broadcast the lookup to avoid shuffling ``facts``, or use a salted join if too large."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return facts.join(broadcast(self.rows), as_list(on), how)
        return salted_join(facts, self.rows, on, how)

    def join_onto_wide(
        self, facts: DataFrame, on: Keys, how: str = "inner"
    ) -> DataFrame:
        """Join like ``join_onto``, for a wide materialized table with many unmatched rows.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead,
        and only the rows that pass it are shuffled. This scans ``facts`` up to three times.
        """
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return self.join_onto(facts, on, how)
        bloom_filter = BloomFilter.of(self.rows, as_list(on))
        if bloom_filter.error_rate > _MAX_FILTER_ERROR_RATE:
            return self.join_onto(facts, on, how)
        candidates, unmatched = bloom_filter.split(facts)
        joined = self.join_onto(candidates, on, how)
        if how in ("left", "left_anti"):
            return joined.unionByName(unmatched, allowMissingColumns=True)
        return joined
