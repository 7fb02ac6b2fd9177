"""Plan shapes: one scan, two exchanges, no Python, pruned and pushed-down reads."""

from pyspark.sql import functions as F

from netentropy.operators.profile import entropy_profile
from netentropy.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_has_two_exchanges_and_no_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(entropy_profile(read_table(spark, sf001, "packets"), "10.20.0.5"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    packets = read_table(spark, sf001, "packets")
    df = entropy_profile(packets.filter(F.col("capture_id") == 5000000003), "10.20.0.5")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(capture_id), EqualTo(capture_id,5000000003)]" in plan
    assert "tcp_flag" not in plan and "packet_id" not in plan


BATCH_JOBS = [
    "direction_split", "size_classes", "packets_trimmed", "time_buckets", "closed_buckets",
    "time_runs", "traffic_volume", "traffic_volume_by_minute", "traffic_volume_per_host",
    "direction_counts", "direction_counts_per_host", "size_class_histogram", "value_histograms",
    "grouped_entropy", "outbound_entropy", "inbound_entropy", "entropy_profile",
    "entropy_profile_closed", "entropy_profile_by_minute", "entropy_profile_per_capture",
    "entropy_profile_per_host", "entropy_profile_by_runs", "inbound_entropy_report_per_host",
    "feature_matrix", "pca_project", "anomaly_scores", "score_ranking", "top_anomalies",
    "pca_fit_per_host", "report_top", "report_pca", "report_volume", "report_entropy",
    "report_strings", "detect_anomalies_per_host", "detect_anomalies_per_capture",
    "packet_log_scan", "approx_entropy_profile", "report_volume_dedup",
]


def test_no_job_uses_cross_joins_or_row_python(spark, sf0001):
    from netentropy import jobs

    for name in BATCH_JOBS:
        plan = plan_text(getattr(jobs, name)(spark, sf0001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
        if "MapInPandas" in plan:
            assert name in {"pca_fit_per_host", "detect_anomalies_per_host", "detect_anomalies_per_capture"}, name
