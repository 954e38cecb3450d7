"""The filter of benchmark seeds grows with the seeds and misses none."""

from pyspark.sql import functions as F

from coldstar.llm import leaks


def test_filter_follows_the_seeds_and_passes_them_all(spark):
    assert leaks.filter_size(0) == 1
    assert 500 < leaks.filter_size(500) <= 1024
    assert leaks.filter_size(10**9) == leaks.FILTER_NUMBERS
    seeds = spark.range(500).select(F.xxhash64("id").alias("seed"))
    passes = leaks.may_be_listed(seeds)
    assert seeds.where(passes(F.col("seed"))).count() == 500
    others = spark.range(1000, 101_000).select(F.xxhash64("id").alias("seed"))
    assert others.where(passes(F.col("seed"))).count() < 100
