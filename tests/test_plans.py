"""Shape of the physical plans: JVM-only matching, pruned scans, bounded top-k."""

import contextlib
import io
import os

import pytest

from echotrack.plans import matching, stored


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_feed_scan_reads_only_what_it_needs(spark, data_dir):
    plan = plan_text(matching.term_matches(spark, data_dir))
    assert "ReadSchema: struct<msg_id:bigint,value:string>" in plan
    assert "ReadSchema: struct<word:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = plan_text(stored.top_connections(spark, data_dir))
    assert plan.count("WindowGroupLimit (") >= 2


def test_lookup_filters_reach_the_scan(spark, data_dir):
    plan = plan_text(stored.lookup_counts(spark, data_dir))
    assert "EqualTo(target,word_edges)" in plan and "EqualTo(word,traffic)" in plan
    assert "ReadSchema: struct<run_id:string,batch_id:bigint,batch_ts:timestamp,target:string,word:string,key:string,delta:bigint>" not in plan
