"""Physical plan checks: the flagship stays JVM-side, joins are equi-joins, scans are pruned."""

from tidewatch.operators import proximity
from tidewatch.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_collision_plan_has_no_nested_loop_or_python(spark, data_dir):
    rows = jobs.enriched_fleet(spark, data_dir)
    text = plan_text(proximity.flag_collisions(rows, 10.0))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_decoding_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.ingest_speedboats(spark, data_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "headers" not in scan and "timestampType" not in scan and "value" in scan


def test_subscription_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(jobs.subscribe_topics(spark, data_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "In(topic" in scan

