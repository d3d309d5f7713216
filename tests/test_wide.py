"""The trainer with all vectors in tables against the library's, and blocks against plain sums."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparselane.operators.blocks import BLOCKS_PER_TASK, LOSS_ID, Blocks


def test_blocks_add_up_to_plain_sums(spark):
    rng = np.random.default_rng(5)
    rows = [(float(rng.integers(2)), [(int(j), float(j % 4)) for j in rng.integers(0, 50, 6)]) for _ in range(200)]
    examples = spark.createDataFrame(rows, "label double, features array<struct<j: bigint, x: double>>")
    w = rng.normal(size=40)  # ids from 40 on have no weight
    weights = spark.createDataFrame([(j, float(v), 0.0) for j, v in enumerate(w)], "j bigint, weight double, move double")
    with Blocks(examples, entries_per_block=100) as blocks:
        found = {r["j"]: r["value"] for r in blocks.sums(weights).collect()}
    expected = dict.fromkeys({j for _, features in rows for j, _ in features} | {LOSS_ID}, 0.0)
    for y, features in rows:
        z = sum(x * w[j] for j, x in features if j < 40)
        expected[LOSS_ID] += np.log1p(np.exp(z)) - y * z
        for j, x in features:
            expected[j] += x * (1 / (1 + np.exp(-z)) - y)
    assert found == pytest.approx(expected)


def test_no_block_is_larger_than_asked_for(spark):
    features = [[(j, 1.0) for j in range(n % 7)] for n in range(300)] + [[(j, 1.0) for j in range(60)]]
    examples = spark.createDataFrame([(1.0, f) for f in features], "label double, features array<struct<j: bigint, x: double>>")
    with Blocks(examples.coalesce(1), entries_per_block=50) as blocks:
        found = blocks.blocks.select(F.size("xs").alias("entries"), F.size("labels").alias("examples")).collect()
    assert all(b["entries"] <= 50 or b["examples"] == 1 for b in found)
    assert sum(b["examples"] for b in found) == 301 and sum(b["entries"] for b in found) == sum(map(len, features))


def test_tasks_stay_small_as_blocks_grow(spark):
    features = [[(n % 9, 1.0), (n % 11 + 9, 2.0)] for n in range(400)]
    examples = spark.createDataFrame([(1.0, f) for f in features], "label double, features array<struct<j: bigint, x: double>>")
    with Blocks(examples, entries_per_block=1) as blocks:
        assert blocks.blocks.rdd.getNumPartitions() >= 400 / BLOCKS_PER_TASK > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert not blocks.blocks.storageLevel.useMemory and not blocks.places.storageLevel.useMemory
        assert blocks.examples == 400
