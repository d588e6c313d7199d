"""Shuffle a corpus into shards with a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates. The concatenated buckets form a uniformly random permutation
of the corpus, which is then split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.words import counts_to_offsets
from tickloom.operators.checks import require_positive
from tickloom.sources.storage import materialize

# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16

# Every task receives all bucket offsets, so cap the bucket count at 32 MB of offsets.
MAX_BUCKETS = 1 << 22


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Shuffle rows, adding a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Every row appears exactly once and unchanged, including rows with nulls. Duplicate rows and
    identical texts are shuffled like any others. Empty input gives empty output, and existing
    ``shard`` or ``slot`` columns are replaced. The order depends on row content, ``seed`` and
    ``bucket_bytes``, not on the cluster or input partitioning, unless one row's duplicates overflow
    a bucket. Raises ``ValueError`` if the corpus needs more than ``MAX_BUCKETS`` buckets.
    """
    require_positive(n_shards=n_shards, bucket_bytes=bucket_bytes)
    docs = docs.drop("shard", "slot")
    hashed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(
            F.lit(seed), "text", F.to_json(F.struct(docs.drop("text")["*"]))
        ).alias("draw"),
        (F.zeroifnull(F.octet_length("text")) + ROW_OVERHEAD_BYTES).alias("size"),
        F.lit(1).alias("rows"),
    )
    key_stats = materialize(
        hashed.groupBy("draw").agg(*(F.sum(c).alias(c) for c in ("size", "rows")))
    )
    n_bytes = key_stats.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))
    if n_buckets > MAX_BUCKETS:
        raise ValueError(f"{n_buckets} buckets are too many; raise bucket_bytes")

    # Salt skewed keys whose duplicates would overflow a bucket. There are fewer such keys than
    # buckets, and the salted rows are materialized so that task retries see the same hashes.
    is_skewed = (F.col("size") > bucket_bytes) & (F.col("rows") > 1)
    skewed_keys = F.broadcast(materialize(key_stats.filter(is_skewed).select("draw")))
    salted_key = F.xxhash64("draw", F.monotonically_increasing_id())
    salted = materialize(
        hashed.join(skewed_keys, "draw", "left_semi").withColumn("draw", salted_key)
    )
    hashed = hashed.join(skewed_keys, "draw", "left_anti").unionByName(salted)
    key_stats = key_stats.filter(~is_skewed).unionByName(salted.drop("row"))

    bucket = F.pmod("draw", n_buckets).cast("int").alias("bucket")
    counts = key_stats.groupBy(bucket).agg(F.sum("rows").alias("rows")).toArrow()
    rows_per_bucket = np.zeros(n_buckets, np.int64)
    rows_per_bucket[counts["bucket"].to_numpy()] = counts["rows"].to_numpy()
    bucketed = _repartition_evenly(hashed.select(bucket, "draw", "row"), n_buckets)
    return _shuffle_buckets(
        bucketed, counts_to_offsets(rows_per_bucket), n_shards, seed
    )


def _shuffle_buckets(
    df: DataFrame, offsets: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Shuffle each bucket and assign shards. ``offsets`` holds the buckets' global row offsets."""
    shard_starts = np.array(
        [shard * int(offsets[-1]) // n_shards for shard in range(n_shards)]
    )

    def shuffle(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        positions = np.arange(*offsets[bucket_id : bucket_id + 2])
        if len(positions) != len(bucket):
            raise RuntimeError(
                "the input changed between the passes; write it to a table first"
            )
        order = np.argsort(bucket["draw"].to_numpy()).tolist()
        fisher_yates(order, random.Random(f"{seed}/{bucket_id}"))
        shards = np.searchsorted(shard_starts, positions, side="right") - 1
        assignments = {
            "shard": shards.astype(np.int32),
            "slot": positions - shard_starts[shards],
        }
        return pa.table({"row": bucket["row"].take(order), **assignments})

    schema = StructType([df.schema["row"], *StructType.fromDDL("shard int, slot long")])
    return (
        df.groupBy("bucket")
        .applyInArrow(shuffle, schema)
        .select("row.*", "shard", "slot")
    )


def _repartition_evenly(df: DataFrame, n_buckets: int) -> DataFrame:
    """Spread buckets evenly across tasks. Hashing would give some several times the mean."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_task = max(1, n_buckets // n_partitions)
    return df.repartitionById(math.ceil(n_buckets / buckets_per_task), "bucket")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, **options: int
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new Parquet table and return it.

    The table is partitioned by ``shard`` and each file is sorted by ``slot``. Empty input gives a
    table with no partition directories.
    """
    sharded = shuffle_into_shards(docs, n_shards, **options)
    sorted_shards = sharded.sortWithinPartitions("shard", "slot")
    sorted_shards.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(items: list, rng: random.Random) -> None:
    """Shuffle in place using ``random()``, the only method reproducible across Python versions."""
    for i in range(len(items) - 1, 0, -1):
        j = int(rng.random() * (i + 1))
        items[i], items[j] = items[j], items[i]
