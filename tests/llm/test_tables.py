"""Test that the helpers shared by corpus operators restore session settings and clean up scratch tables."""

from __future__ import annotations

import os
from contextvars import copy_context

from lakesteward.llm.boilerplate import remove_boilerplate
from lakesteward.llm.tables import workspace
from lakesteward.sources.scratch import scratch_scope, shared_root

CODEC = "spark.sql.parquet.compression.codec"


def test_settings_are_restored_after_concurrent_workspaces_exit(spark):
    original_codec = spark.conf.get(CODEC)
    workspaces = [(copy_context(), workspace(spark)) for _ in range(2)]
    for context, manager in workspaces:
        context.run(manager.__enter__)
    for context, manager in workspaces:
        assert spark.conf.get(CODEC) == "zstd"
        context.run(manager.__exit__, None, None, None)
    assert spark.conf.get(CODEC) == original_codec


def test_operator_retains_only_the_scratch_table_backing_its_result(spark):
    scratch_dir = shared_root(spark).removeprefix("file:")
    initial_count = len(os.listdir(scratch_dir))
    with scratch_scope():
        remove_boilerplate(spark.sql("SELECT 'site' AS source, 'line' AS text"))
        assert len(os.listdir(scratch_dir)) == initial_count + 1
    assert len(os.listdir(scratch_dir)) == initial_count
