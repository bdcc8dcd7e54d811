"""Tests for distributing broadcast values and row buckets to Spark tasks."""

import pickle
import subprocess
import sys

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from shoppulse.llm.tasks import _PickleByValue, map_buckets
from shoppulse.llm.url_filter import GlobAutomaton, UrlRule
from tests.support import get_physical_plan, collect_sorted_rows


def test_broadcast_value_works_without_package_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['shoppulse'] = None; "
        "print(pickle.load(sys.stdin.buffer).decide(pyarrow.array(['abc']))[0]['rule'])"
    )
    payload = pickle.dumps(
        _PickleByValue(GlobAutomaton([UrlRule("found", "block", "a*")]))
    )
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload).strip()
        == b"found"
    )


def test_buckets_are_partitioned_evenly_in_one_shuffle(spark):
    def count_rows(bucket: pa.Table) -> pa.Table:
        return pa.table({"size": [bucket.num_rows]})

    sizes_df = map_buckets(
        spark.range(50).selectExpr("int(id % 5) AS lot"), 5, count_rows, "size long"
    )
    assert get_physical_plan(sizes_df).count("Exchange") == 1
    assert collect_sorted_rows(sizes_df.withColumn("task", spark_partition_id())) == [
        (10, n) for n in range(5)
    ]
