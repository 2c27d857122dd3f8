"""Jobs that read posts as landed files give the same rows whether the table is
one file or a folder of shuffled part files."""

import os

import pytest
from pyspark.sql import functions as F

from moodmill.operators.graph import connected_components
from moodmill.plans.inputs import Inputs
from moodmill.streaming import windows


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    root, source = tmp_path_factory.mktemp("tables"), os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "posts.parquet":
            os.symlink(f"{source}/{name}", root / name)
    posts = spark.read.parquet(f"{source}/posts.parquet")
    posts.repartition(5, F.xxhash64("text", "received_ts")).write.parquet(f"{root}/posts.parquet")
    return str(root)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(1002).select("id", (F.col("id") + 5).alias("label"))
    counts = connected_components(nodes, chain).groupBy("label").count()
    assert {tuple(r) for r in counts.collect()} == {(5, 1001), (1006, 1)}


def test_copy_in_a_later_file_counts_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    inputs, posts = Inputs(spark, root), spark.read.parquet(f"{root}/posts.parquet")
    for _ in range(2):  # the same posts land twice
        posts.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    stream = windows.alert_stream(
        spark, f"{tmp_path}/landing", inputs.lexicon_lookup, inputs.stopwords, inputs.tracks,
        f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True, max_files_per_trigger=1,
    )
    stream.awaitTermination()
    stored = windows.read_alert_windows(spark, f"{tmp_path}/out", min_posts=1, share=0.0)
    assert stored.agg(F.sum("posts")).first()[0] == inputs.rated().count()
