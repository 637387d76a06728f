"""Test the corpus pipeline's memory usage outside the JVM heap."""

import mmap
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staymart.llm.memory import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    release_memory,
    releasing_memory,
)
from staymart.llm.tokenizer import Encoder, read_tokenizer
from tests.llm.support import frame, random_text


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_encoders_do_not_leak_memory_in_reused_worker():
    tokenizer_definition = read_tokenizer()
    texts = pa.array([random_text(random.Random(19), 30_000)])

    def measure_rss_after(n_tasks: int) -> int:
        for _ in range(n_tasks):
            Encoder(tokenizer_definition, None).encode(texts)
        release_memory()
        return resident_bytes()

    baseline_rss = measure_rss_after(3)
    assert measure_rss_after(15) - baseline_rss < 15 << 20


@pytest.mark.parametrize(
    "allocate", [lambda size: b"x" * size, lambda size: pa.repeat(1, size // 8)]
)
def test_finished_task_returns_freed_memory_to_os(allocate):
    block_size = 1 << 16
    n_blocks = 2000
    retained_blocks = []

    @releasing_memory
    def run_task(batches):
        blocks = [allocate(block_size) for _ in range(n_blocks)]
        # Retain some blocks so that the allocator cannot shrink the heap automatically.
        retained_blocks.extend(blocks[199::200])
        yield from batches

    release_memory()
    baseline_rss = resident_bytes()
    batch = pa.record_batch({"value": [1]})
    assert list(run_task(iter([batch]))) == [batch]
    assert resident_bytes() - baseline_rss < block_size * n_blocks / 3


@pytest.mark.parametrize(
    "name", ["quality_rules", "line_dedup", "near_duplicates", "packing"]
)
def test_stage_tasks_release_memory(spark, monkeypatch, name):
    release_count = spark.sparkContext.accumulator(0)
    rng = random.Random(17)
    monkeypatch.setattr(
        "staymart.llm.memory.release_memory", lambda: release_count.add(1)
    )
    docs = frame(
        spark, [(doc_id, random_text(rng, 60)) for doc_id in range(30)], partitions=2
    )
    dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert release_count.value >= 2


def test_arrow_batch_size_is_bounded_without_truncating_long_texts(spark, settings):
    settings({BATCH_BYTES_CONFIG_KEY: "1m"})
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    text = random_text(random.Random(18), 10_000)
    docs = spark.range(300, numPartitions=1).select(
        F.concat("id", F.lit(f" {text}")).alias("text")
    )

    def measure_batches(batches):
        for batch in batches:
            n_intact = sum(row.endswith(text) for row in batch["text"].to_pylist())
            yield pa.record_batch({"size": [batch.nbytes], "whole": [n_intact]})

    batches = (
        corpus_pipeline.keep_prose(spark, docs, "unused")
        .mapInArrow(measure_batches, "size LONG, whole LONG")
        .collect()
    )
    assert sum(batch.whole for batch in batches) == 300
    assert max(batch.size for batch in batches) < MAX_BATCH_BYTES + 2 * len(
        text.encode()
    )


def test_existing_session_batch_size_limit_is_preserved(spark, settings):
    settings({BATCH_BYTES_CONFIG_KEY: "1m"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
