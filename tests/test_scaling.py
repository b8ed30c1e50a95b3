"""Tests for query plan and workspace properties that matter only on a cluster."""

import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from tablemill.operators.relational import lookup
from tablemill.plans.missions.reports import parse_missions
from tablemill.sources.landing import read_input_files
from tablemill.workspace import get_shared_folder


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup(
        skewed_df, skewed_df.filter("key < 900").groupBy("key").count(), "key", how
    )
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


def test_text_jobs_push_down_kind_filter_and_prune_workbook_column(
    spark, configure, odd_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        parse_missions(read_input_files(spark, odd_dir, "missions"))
    )
    assert "EqualTo(kind,missions)" in plan and "workbook" not in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
