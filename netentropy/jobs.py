"""Ready-made batch jobs over a folder of stored tables.

Each job takes a session and the folder holding ``packets.parquet`` and the other tables, runs
one step of the detection (or the whole of it) over the whole tables and returns a DataFrame.
``host`` is the monitored address; for jobs over every monitored host it comes from
``monitored_hosts`` through each packet's capture. Jobs that write (reports, quarantine,
archives, merges) put their output in a new folder below the session's
``spark.checkpoint.dir`` unless the caller names a store; pass the same store to later runs to
append to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netentropy.functions.labels import bucket_start
from netentropy.functions.text import size_class
from netentropy.operators import approx as AP
from netentropy.operators import frequent as FV
from netentropy.operators import hosts as H
from netentropy.operators import packets as P
from netentropy.operators import profile as PR
from netentropy.operators import runs as R
from netentropy.operators.moments import component_turns, moments
from netentropy.operators.pca import (
    PCA_FEATURES,
    components_frame,
    fit_components,
    fit_components_by,
)
from netentropy.operators.ranking import rank_by_score
from netentropy.operators.rolling import rolling_profile
from netentropy.operators.sessions import client_sessions as _client_sessions
from netentropy.plans import detect as D
from netentropy.plans import reports as RP
from netentropy.plans.archive import archive_lines, quarantine_to
from netentropy.plans.explain import frequent_values as _frequent_in_buckets
from netentropy.plans.kinds import alert_kinds, deviating_buckets
from netentropy.plans.network import network_anomalies
from netentropy.plans.residual import residual_anomalies
from netentropy.plans.upsert import dedup_volume_reports
from netentropy.session import reliable_checkpoint, scratch_path
from netentropy.sources.logs import parse_log_lines, read_numbered_lines
from netentropy.sources.sinks import JdbcStore, TableStore
from netentropy.sources.tables import read_table
from netentropy.sources.versions import read_version, write_version

# The monitored host the single-host jobs watch when no other address is given.
PRIMARY_HOST = "10.20.0.5"

# The label from which buckets count as new traffic when no other one is given.
NEW_SINCE = "2026-03-02 02:00:00"

LINE_KEYS = ["line_id", "capture_id", "line_no"]


def _packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "packets")


def _host_packets(spark: SparkSession, folder: str) -> DataFrame:
    return _with_hosts(spark, folder, _packets(spark, folder))


def _with_hosts(spark: SparkSession, folder: str, packets: DataFrame) -> DataFrame:
    return H.attach_hosts(
        packets,
        read_table(spark, folder, "captures"),
        read_table(spark, folder, "monitored_hosts"),
    )


# ---------------------------------------------------------------- per-packet steps


def direction_split(spark, folder, host=PRIMARY_HOST):
    """Each packet tagged ``out`` (sent by the host) or ``in``."""
    df = P.with_direction(_packets(spark, folder), host)
    return df.select("packet_id", "bucket", "direction")


def size_classes(spark, folder, width=100):
    """Each packet's 100-byte size class."""
    df = _packets(spark, folder)
    return df.select("packet_id", "bytes", size_class("bytes", width).alias("size_class"))


def packets_trimmed(spark, folder):
    """The packet table with every text field trimmed, as kept for the raw archive."""
    df = _packets(spark, folder).select(
        "packet_id", "capture_id", "seq", "ts", *P.TEXT_COLUMNS, "bytes"
    )
    return P.trim_fields(df)


# ---------------------------------------------------------------- buckets


def time_buckets(spark, folder):
    """Packets and first/last event time per time label."""
    return P.time_buckets(_packets(spark, folder))


def closed_buckets(spark, folder):
    """Packets per label, every label except the greatest (still open) one."""
    return P.closed_buckets(_packets(spark, folder))


def time_runs(spark, folder):
    """Buckets as runs of one label per capture in arrival order."""
    return R.time_runs(_packets(spark, folder), ["capture_id"])


# ---------------------------------------------------------------- volume and counts


def traffic_volume(spark, folder):
    """Bytes and packets per bucket."""
    return PR.traffic_volume(_packets(spark, folder))


def traffic_volume_by_minute(spark, folder):
    """Bytes and packets per UTC minute of event time."""
    df = _packets(spark, folder).withColumn("minute", bucket_start("ts", 60))
    return PR.traffic_volume(df, ["minute"])


def traffic_volume_per_host(spark, folder):
    """Bytes and packets per bucket for every monitored host (the host of each capture)."""
    df = H.attach_host_ids(_packets(spark, folder), read_table(spark, folder, "captures"))
    return PR.traffic_volume(df, ["host_id", "bucket"])


def direction_counts(spark, folder, host=PRIMARY_HOST):
    """Outbound and inbound packets per bucket."""
    return PR.direction_counts(_packets(spark, folder), host)


def direction_counts_per_host(spark, folder):
    """Outbound and inbound packets per bucket for every monitored host."""
    df = _host_packets(spark, folder)
    return PR.direction_counts(df, F.col("host_address"), ["host_id", "bucket"])


def size_class_histogram(spark, folder, host=PRIMARY_HOST):
    """Packets per direction and size class over the whole log."""
    return PR.size_class_histogram(_packets(spark, folder), host)


# ---------------------------------------------------------------- entropies


def value_histograms(spark, folder, host=PRIMARY_HOST):
    """Packets per bucket, feature and exact value."""
    hist = PR.value_histograms(_packets(spark, folder), host)
    return PR.named_histograms(hist).select("bucket", "feature", "value", "n")


def grouped_entropy(spark, folder):
    """Entropy of the source address distribution of each capture."""
    return PR.grouped_entropy(_packets(spark, folder), ["capture_id"], "src_ip")


def outbound_entropy(spark, folder, host=PRIMARY_HOST):
    """Outbound packets and the four outbound entropies per bucket (0 without outbound)."""
    return PR.outbound_entropy(_packets(spark, folder), host)


def inbound_entropy(spark, folder, host=PRIMARY_HOST):
    """Inbound packets and the four inbound entropies per bucket (0 without inbound)."""
    return PR.inbound_entropy(_packets(spark, folder), host)


def entropy_profile(spark, folder, host=PRIMARY_HOST):
    """Volume and the eight entropies per bucket."""
    return PR.entropy_profile(_packets(spark, folder), host)


def entropy_profile_closed(spark, folder, host=PRIMARY_HOST):
    """The profile of every closed bucket: the rows the detection fits on."""
    return D.closed_profile(_packets(spark, folder), host)


def entropy_profile_by_minute(spark, folder, host=PRIMARY_HOST):
    """The profile over one-minute event-time buckets."""
    df = P.with_time_bucket(_packets(spark, folder), 60)
    return PR.entropy_profile(df, host)


def entropy_profile_per_capture(spark, folder):
    """The profile of every capture against its own monitored host."""
    df = _host_packets(spark, folder)
    return PR.entropy_profile(df, F.col("host_address"), ["capture_id", "bucket"])


def entropy_profile_per_host(spark, folder):
    """The profile of every monitored host over all of its captures."""
    df = _host_packets(spark, folder)
    return PR.entropy_profile(df, F.col("host_address"), ["host_id", "bucket"])


def entropy_profile_by_runs(spark, folder):
    """The profile with buckets as runs of one label per capture in arrival order."""
    df = _with_hosts(spark, folder, R.assign_runs(_packets(spark, folder), ["capture_id"]))
    return PR.entropy_profile(df, F.col("host_address"), ["capture_id", "run_start", "bucket"])


def rolling_entropy_profile(spark, folder, host=PRIMARY_HOST, seconds=60):
    """The profile of the last minute at every second that has packets."""
    return rolling_profile(_packets(spark, folder), host, seconds)


def inbound_entropy_report_per_host(spark, folder):
    """The entropyTime report of every monitored host, without each host's open bucket."""
    closed = D.closed_profile(
        _host_packets(spark, folder), F.col("host_address"), "bucket", by=["host_id"]
    )
    return closed.select(
        "host_id",
        F.col("bucket").alias("entropy_time"),
        F.col("in_src_ip").alias("entropy_srcip"),
        F.col("in_src_port").alias("entropy_srcport"),
        F.col("in_dst_port").alias("entropy_dstport"),
    )


# ---------------------------------------------------------------- PCA and scores


def feature_matrix(spark, folder, host=PRIMARY_HOST):
    """The five detection features of every closed bucket as one array."""
    closed = D.closed_profile(_packets(spark, folder), host)
    return closed.select("bucket", F.array(*[F.col(f) for f in PCA_FEATURES]).alias("features"))


def _detection(spark, folder, host=PRIMARY_HOST, k=5):
    return D.detect(_packets(spark, folder), host, k=k)


def pca_fit(spark, folder, host=PRIMARY_HOST):
    """The two principal components of the closed buckets' features."""
    return _detection(spark, folder, host).components()


def pca_project(spark, folder, host=PRIMARY_HOST):
    """Uncentred coordinates of every closed bucket on the two components."""
    return _detection(spark, folder, host).scored.select("bucket", "pca_d1", "pca_d2")


def anomaly_scores(spark, folder, host=PRIMARY_HOST):
    """Coordinates and distance from the origin of every closed bucket."""
    return _detection(spark, folder, host).scored.select("bucket", "pca_d1", "pca_d2", "score")


def score_ranking(spark, folder, host=PRIMARY_HOST):
    """All closed buckets ranked by score, lowest first."""
    scored = _detection(spark, folder, host).scored.select("bucket", "score")
    return rank_by_score(scored).select("rank", "bucket", "score")


def top_anomalies(spark, folder, host=PRIMARY_HOST, k=5):
    """The k highest-scoring closed buckets."""
    top = _detection(spark, folder, host, k).top
    return top.select("rank", "bucket", "pca_d1", "pca_d2", "score")


def explain_top_anomalies(spark, folder, host=PRIMARY_HOST, k=5, places=3):
    """The most frequent addresses, ports and sizes in the k most unusual buckets."""
    packets = _packets(spark, folder)
    return _frequent_in_buckets(packets, host, reliable_checkpoint(D.detect(packets, host, k=k).top), places)


def score_new_traffic(spark, folder, host=PRIMARY_HOST, since=NEW_SINCE, model=None):
    """Scores the closed buckets from label ``since`` on with components fitted on earlier buckets
    alone, so new anomalies don't shift their own yardstick. The components are stored as a new
    version of the table at ``model`` and scores are computed from there."""
    profile = reliable_checkpoint(PR.entropy_profile(_packets(spark, folder), host))
    closed = P.drop_greatest(profile)
    model = model or scratch_path(spark, "components")
    past = fit_components(closed.filter(F.col("bucket") < since))
    write_version(components_frame(spark, *past, PCA_FEATURES), model)
    scored = D.score_with(closed.filter(F.col("bucket") >= since), read_version(spark, model))
    return scored.select("bucket", "pca_d1", "pca_d2", "score")


def detect_residual_anomalies(spark, folder, host=PRIMARY_HOST):
    """Every closed bucket in which the usual relation between the five entropies breaks."""
    return residual_anomalies(reliable_checkpoint(D.closed_profile(_packets(spark, folder), host)))


def component_drift(spark, folder, host=PRIMARY_HOST, model=None):
    """How far each hour's two components have turned from those of all earlier hours.

    Hours are summed up in one stored row each (a new version of the table at ``model``), and every
    fit is made from these rows."""
    closed = D.closed_profile(_packets(spark, folder), host)
    model = model or scratch_path(spark, "hourly-moments")
    write_version(moments(closed.withColumn("hour", F.substring("bucket", 1, 13)), by=["hour"]), model)
    return component_turns(read_version(spark, model), "hour").toDF(
        "hour", "buckets", "eigenvalue_1", "eigenvalue_2", "turn"
    )


def detect_network_anomalies(spark, folder, k=5):
    """The minutes in which all monitored hosts together behave most unusually."""
    minutes = P.with_time_bucket(_host_packets(spark, folder), 60)
    profile = reliable_checkpoint(PR.entropy_profile(minutes, F.col("host_address"), ["host_id", "bucket"]))
    return network_anomalies(P.drop_greatest(profile), k)


def classify_anomalies(spark, folder):
    """The unusual minutes of every monitored host, grouped by kind of deviation."""
    minutes = P.with_time_bucket(_host_packets(spark, folder), 60)
    closed = D.closed_profile(minutes, F.col("host_address"), by=["host_id"])
    return alert_kinds(deviating_buckets(closed, ["host_id"]), ["host_id"]).select(
        "host_id", "bucket", "kind", "alerts", "distance", *PCA_FEATURES
    )


def pca_fit_per_host(spark, folder):
    """Two components per monitored host with at least three closed buckets."""
    closed = D.closed_profile(
        _host_packets(spark, folder), F.col("host_address"), "bucket", by=["host_id"]
    )
    return fit_components_by(closed, ["host_id"], min_rows=3)


# ---------------------------------------------------------------- reports and the whole job


def _report(spark, folder, name, host=PRIMARY_HOST, as_strings=False):
    return _detection(spark, folder, host).reports(as_strings)[name]


def report_top(spark, folder, host=PRIMARY_HOST):
    """The topx table: five most unusual closed buckets and their coordinates."""
    return _report(spark, folder, "topx", host)


def report_pca(spark, folder, host=PRIMARY_HOST):
    """The pcaTime table: coordinates of every closed bucket."""
    return _report(spark, folder, "pcaTime", host)


def report_volume(spark, folder, host=PRIMARY_HOST):
    """The bytesNumTime table: bytes and packets of every closed bucket."""
    closed = P.drop_greatest(PR.traffic_volume(_packets(spark, folder)))
    return RP.report_volume(closed)


def report_entropy(spark, folder, host=PRIMARY_HOST):
    """The entropyTime table: inbound address and port entropies of every closed bucket."""
    closed = D.closed_profile(_packets(spark, folder), host)
    return RP.report_entropy(closed)


def report_strings(spark, folder, host=PRIMARY_HOST):
    """The entropyTime table as the stored text layout."""
    return RP.as_text(report_entropy(spark, folder, host))


def _run_detection(spark, packets, host, store, label="bucket", k=5):
    result = D.detect(packets, host, k=k, label=label)
    RP.write_reports(spark, result.reports(), store, rows=result.report_rows())
    return result.top.select("rank", label, "pca_d1", "pca_d2", "score")


def detect_anomalies(spark, folder, host=PRIMARY_HOST, store=None, k=5):
    """The whole job: profile, drop the open bucket, PCA, top k, append the four reports."""
    store = store or TableStore(scratch_path(spark, "reports"))
    return _run_detection(spark, _packets(spark, folder), host, store, k=k)


def detect_anomalies_stored_text(spark, folder, host=PRIMARY_HOST, store=None, k=5):
    """The whole job with its reports appended as text, returned as the store reads them back."""
    store = store or TableStore(scratch_path(spark, "reports-text"))
    result = D.detect(_packets(spark, folder), host, k=k)
    RP.write_reports(spark, result.reports(as_strings=True), store, rows=result.report_rows())
    return RP.stored_values(spark, store)


def detect_anomalies_by_minute(spark, folder, host=PRIMARY_HOST, store=None, k=5):
    """The whole job over one-minute event-time buckets."""
    store = store or TableStore(scratch_path(spark, "reports-by-minute"))
    df = P.with_time_bucket(_packets(spark, folder), 60)
    return _run_detection(spark, df, host, store, k=k)


def detect_anomalies_from_lines(
    spark, folder, host=PRIMARY_HOST, store=None, quarantine=None, k=5
):
    """The whole job from raw log lines: parse, quarantine bad lines, detect, append reports."""
    lines = read_table(spark, folder, "packet_lines")
    quarantine_to(lines, quarantine or TableStore(scratch_path(spark, "quarantine")))
    packets = parse_log_lines(lines, keep=LINE_KEYS)
    store = store or TableStore(scratch_path(spark, "reports-from-lines"))
    return _run_detection(spark, packets, host, store, k=k)


def detect_anomalies_per_host(spark, folder, k=5):
    """One detection per monitored host over the packets of its captures; top k of each."""
    result = D.detect_by(_host_packets(spark, folder), ["host_id"], F.col("host_address"), k=k)
    return result.top.select("host_id", "rank", "bucket", "pca_d1", "pca_d2", "score")


def detect_anomalies_per_capture(spark, folder, k=5):
    """One detection per capture with buckets as runs in arrival order; top k of each."""
    df = _with_hosts(spark, folder, R.assign_runs(_packets(spark, folder), ["capture_id"]))
    result = D.detect_by(
        df, ["capture_id"], F.col("host_address"), k=k, label="run_start", extra_keys=["bucket"]
    )
    return result.top.select(
        "capture_id", "rank", "run_start", "bucket", "pca_d1", "pca_d2", "score"
    )


def detect_anomalies_from_lines_by_runs(spark, folder, store=None, quarantine=None, k=5):
    """One detection per raw capture log, its lines in file order and a new bucket whenever the
    label changes; top k of each log. Bad lines are quarantined and never split a run. The four
    reports of every log are appended as text."""
    lines = read_table(spark, folder, "packet_lines")
    quarantine_to(lines, quarantine or TableStore(scratch_path(spark, "quarantine")))
    packets = H.attach_hosts(
        parse_log_lines(lines, keep=LINE_KEYS),
        read_table(spark, folder, "captures"),
        read_table(spark, folder, "monitored_hosts"),
    )
    df = R.assign_runs(packets, ["capture_id"], "line_no", then=["line_id"])
    result = D.detect_by(
        df, ["capture_id"], F.col("host_address"), k=k, label="run_start", extra_keys=["bucket"]
    )
    store = store or TableStore(scratch_path(spark, "reports-from-lines-by-runs"))
    tables = RP.report_tables(
        result.closed, result.scored, result.top, as_strings=True, by=["capture_id"]
    )
    RP.write_reports(spark, tables, store)
    return result.top.select(
        "capture_id", "rank", F.col("run_start.line_no").alias("run_start"), "bucket",
        "pca_d1", "pca_d2", "score",
    )


def jdbc_append(spark, folder, url, properties=None, host=PRIMARY_HOST):
    """Runs the detection and appends its four tables to the database at the JDBC ``url``, which
    every executor must reach. Returns ``table_name, rows_written``."""
    store = JdbcStore(url, properties or {})
    result = D.detect(_packets(spark, folder), host)
    return RP.write_reports(spark, result.reports(), store, rows=result.report_rows())


# ---------------------------------------------------------------- raw logs


def packet_log_scan(spark, folder):
    """Typed packet rows of every good raw log line (bad lines dropped)."""
    return parse_log_lines(read_table(spark, folder, "packet_lines"), keep=LINE_KEYS)


def bad_line_quarantine(spark, folder, store=None):
    """Every rejected log line with its reason, written to a quarantine table."""
    store = store or TableStore(scratch_path(spark, "quarantine"))
    lines = read_table(spark, folder, "packet_lines")
    quarantine_to(lines, store)
    return store.read(spark, "bad_lines")


def raw_packet_archive(spark, folder, store=None, quarantine=None):
    """Appends every good log line, trimmed and as text, to the ``rawData`` archive."""
    lines = read_table(spark, folder, "packet_lines")
    store = store or TableStore(scratch_path(spark, "archive"))
    quarantine = quarantine or TableStore(scratch_path(spark, "quarantine"))
    return archive_lines(spark, lines, store, quarantine)


def entropy_profile_from_lines(spark, folder, host=PRIMARY_HOST, quarantine=None):
    """The per-bucket profile of one host from raw log lines, bad lines quarantined."""
    lines = read_table(spark, folder, "packet_lines")
    quarantine_to(lines, quarantine or TableStore(scratch_path(spark, "quarantine")))
    return PR.entropy_profile(parse_log_lines(lines, keep=LINE_KEYS), host)


def profile_log_files(spark, folder, logs, quarantine=None):
    """The profile of every run of equal labels in raw log files, read in file order.

    ``logs`` holds one file per capture in folders named ``capture_id=<id>``. Bad lines go to a
    quarantine table with their file and line number and never split a run. ``run_start`` and
    ``run_end`` are the numbers of a run's first and last good line."""
    lines = read_numbered_lines(spark, logs)
    quarantine_to(lines, quarantine or TableStore(scratch_path(spark, "quarantine")), ["file_name", "line_no"])
    packets = parse_log_lines(lines, keep=["capture_id", "line_no"])
    runs = _with_hosts(spark, folder, R.assign_runs(packets, ["capture_id"], "line_no"))
    profile = PR.entropy_profile(
        runs, F.col("host_address"), ["capture_id", "run_start", "bucket"], last="line_no"
    ).withColumnRenamed("line_no", "run_end")
    return profile.select(
        F.col("capture_id").cast("bigint").alias("capture_id"), "run_start", "run_end", "bucket", "bytes", "packets",
        *PR.PROFILE_FEATURES,
    )


# ---------------------------------------------------------------- clients and frequent values


def client_sessions(spark, folder, gap_seconds=60):
    """Sessions between each client and monitored host, over all captures of that host."""
    return _client_sessions(_host_packets(spark, folder), F.col("host_address"), gap_seconds)


def frequent_values(spark, folder, host=PRIMARY_HOST, store=None):
    """Each hour's most frequent addresses and ports, from one stored summary per minute and feature."""
    store = store or scratch_path(spark, "value-summaries")
    write_version(FV.summarise_values(_packets(spark, folder), host), store)
    return FV.frequent_values(read_version(spark, store))


# ---------------------------------------------------------------- stored volume reports


def report_volume_dedup(spark, folder):
    """The stored volume report without the rows that repeated appends duplicated."""
    return dedup_volume_reports(read_table(spark, folder, "volume_reports"))


def approx_entropy_profile(spark, folder, host=PRIMARY_HOST):
    """The per-bucket profile with approximate entropies, for floods of distinct values."""
    return AP.approx_entropy_profile(_packets(spark, folder), host)
