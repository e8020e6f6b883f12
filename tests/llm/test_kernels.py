import itertools
import operator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, sequence

from feedlake.llm import expressions, kernels
from tests.building import collect_sorted


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9, 1_000])
def test_prefix_scan_computes_cumulative_sums(spark, size):
    values = F.slice(sequence(lit(1), lit(1_000)), 1, size)
    sums = (
        spark.range(1).select(expressions.prefix_scan(values, operator.add)).first()[0]
    )
    assert sums == list(itertools.accumulate(range(1, size + 1)))


@pytest.mark.parametrize("size", [1, 2, 5, 8, 40])
def test_window_hashes_match_iff_windows_are_equal(spark, size):
    items = "abaababaabaababaababaabaab"
    hashes = (
        spark.range(1)
        .select(expressions.window_hashes(lit(list(items)), size))
        .first()[0]
    )
    windows = [items[i : i + size] for i in range(len(items) - size + 1)]
    assert [hashes.index(h) for h in hashes] == [
        windows.index(window) for window in windows
    ]


def test_kernel_batches_respect_approximate_byte_limit(spark):
    texts = spark.range(40, numPartitions=1).select(
        repeat(lit("a"), 2**20).alias("text")
    )

    def get_batch_size(batch: pa.Array) -> list:
        return [[len(batch)] * len(batch)]

    sizes = collect_sorted(
        kernels.with_kernel(texts, get_batch_size, "size int", col("text")), "size"
    )
    assert len(sizes) == 40 and sizes[-1][0] <= kernels.BATCH_BYTES // 2**20 + 1


def test_invalid_utf8_becomes_replacement_character(spark):
    # The input deliberately contains invalid UTF-8.
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert malformed_df.select(kernels.sanitised_text()).first()[0] == "a\ufffdb"
