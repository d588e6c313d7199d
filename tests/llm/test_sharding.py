import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, random_text, read_rows
from tests.support import assert_same_rows
from tickloom.llm.queries import shard_placements
from tickloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert np.ptp([shard_sizes[shard] for shard in range(n_shards)]) <= 1


def get_ordered_doc_ids(sharded_df):
    return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]


def test_report_assigns_each_document_exactly_once(spark, sample_folder):
    rows = shard_placements(spark, sample_folder).collect()
    assert_balanced_and_contiguous(rows, 40)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in read_rows(sample_folder)}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)


def test_shuffle_order_depends_on_seed_not_input_partitioning(spark):
    docs = documents(spark, [random_text(i % 7, 5) for i in range(503)])
    baseline_ids, same_seed_ids, other_seed_ids = (
        get_ordered_doc_ids(shuffle_into_shards(df, 4, seed, bucket_bytes=1000))
        for df, seed in ((docs, 1), (docs.orderBy("text").coalesce(1), 1), (docs, 2))
    )
    assert baseline_ids == same_seed_ids != other_seed_ids and sorted(
        baseline_ids
    ) == list(range(503))
    assert abs(np.corrcoef(baseline_ids, range(503))[0, 1]) < 0.15


def test_duplicate_rows_are_distributed_across_shards(spark):
    ids_df = spark.range(0, 1200, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    docs = ids_df.selectExpr("*", "'text' AS text")
    rows = shuffle_into_shards(docs, 6, bucket_bytes=1000).collect()
    assert_balanced_and_contiguous(rows, 6)
    assert (
        len(rows) == 1200
        and len({row.shard for row in rows if row.doc_id is None}) == 6
    )


def test_write_shards_sorts_by_slot_and_fails_if_path_exists(spark, tmp_path):
    path = tmp_path / "shards"
    docs = documents(spark, [random_text(i, 3) for i in range(100)])
    assert_balanced_and_contiguous(
        write_shards(docs, str(path), 3, bucket_bytes=200).collect(), 3
    )
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in path.glob("*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 100 and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(path), 3)


def test_every_permutation_is_equally_likely():
    permutation_counts = Counter()
    for seed in range(6000):
        fisher_yates(items := [0, 1, 2], random.Random(f"{seed}/0"))
        permutation_counts[tuple(items)] += 1
    assert len(permutation_counts) == 6 and all(
        abs(count - 1000) < 110 for count in permutation_counts.values()
    )
