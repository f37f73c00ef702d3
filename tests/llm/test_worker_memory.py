import os
import platform
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from galewatch.llm import bpe
from galewatch.llm.batches import map_slices


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="reads /proc, and only glibc trims its heap",
)
def test_worker_releases_freed_memory_to_os():
    def get_rss_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            // 2**20
        )

    retained_blocks = []

    def compute(_):
        blocks = [np.ones(2**16, np.uint8) for _ in range(3200)]
        retained_blocks.extend(blocks[::-100])
        return [[get_rss_mb(os.getpid())]]

    class FakeDataFrame:
        """Runs the task function in-process so memory usage can be measured before anything else is freed."""

        def mapInArrow(self, func, _):
            return list(func([pa.record_batch({"text": ["a"]})]))

    (result,) = map_slices(FakeDataFrame(), compute, StructType().add("peak", "long"))
    assert get_rss_mb(os.getpid()) < result["peak"][0].as_py() - 150


def test_pipeline_limits_encoding_batches_to_one_megabyte(spark, tmp_path, monkeypatch):
    # The texts are synthetic.
    docs = spark.range(0, 600, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )
    encode_texts = bpe.encode_texts

    def encode_with_size_limit(texts, vocabulary):
        if texts.nbytes > 2**20:
            raise MemoryError(texts.nbytes)
        return encode_texts(texts, vocabulary)

    monkeypatch.setattr(bpe, "encode_texts", encode_with_size_limit)
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    assert encoded_df.groupBy("n_tokens").count().collect() == [(1000, 600)]
