import pytest

from netentropy.operators.profile import PROFILE_FEATURES, entropy_profile
from netentropy.plans.detect import closed_profile, detect
from netentropy.operators.ranking import rank_by_score
from tests import golden

TOL = 1e-6


@pytest.fixture(scope="module")
def packets(spark):
    return spark.createDataFrame(golden.rows(), golden.COLUMNS).repartition(3)


def test_profile_matches_hand_worked_values(packets):
    got = {r["bucket"]: r for r in closed_profile(packets, golden.HOST).collect()}
    assert set(got) == set(golden.PROFILE)
    for bucket, want in golden.PROFILE.items():
        row = got[bucket]
        assert row["bytes"] == want[0] and row["packets"] == want[1]
        for name, value in zip(PROFILE_FEATURES, want[2:]):
            assert row[name] == pytest.approx(value, abs=TOL), (bucket, name)


def test_last_bucket_is_kept_by_the_plain_profile(packets):
    buckets = {r["bucket"] for r in entropy_profile(packets, golden.HOST).collect()}
    assert "10:00:08" in buckets and "10:00:06" not in buckets


def test_loadings_and_eigenvalues(packets):
    result = detect(packets, golden.HOST)
    for comp, want in golden.LOADINGS.items():
        assert result.eigenvalues[comp - 1] == pytest.approx(want[0], abs=TOL)
        assert list(result.loadings[comp - 1]) == pytest.approx(list(want[1:]), abs=TOL)
    frame = {r["component"]: r for r in result.components().collect()}
    assert frame[1]["in_src_port"] == pytest.approx(0.657898, abs=TOL)


def test_scores_and_tie_rule(packets):
    result = detect(packets, golden.HOST)
    top = result.top.orderBy("rank").collect()
    assert [r["bucket"] for r in top] == [s[0] for s in golden.SCORES[:5]]
    for row, want in zip(top, golden.SCORES):
        assert row["pca_d1"] == pytest.approx(want[1], abs=TOL)
        assert row["pca_d2"] == pytest.approx(want[2], abs=TOL)
        assert row["score"] == pytest.approx(want[3], abs=TOL)
    ranked = rank_by_score(result.scored.select("bucket", "score")).orderBy("rank").collect()
    lowest_first = ["10:00:01", "10:00:05", "10:00:02", "10:00:00", "10:00:03", "10:00:07", "10:00:04"]
    assert [r["bucket"] for r in ranked] == lowest_first
    assert [r["rank"] for r in ranked] == list(range(1, 8))


def test_reports_shapes(packets):
    tables = detect(packets, golden.HOST).reports()
    assert tables["topx"].columns == ["packet_time", "pca_d1", "pca_d2"]
    assert tables["pcaTime"].count() == 7
    volume = {r["bytes_time"]: r for r in tables["bytesNumTime"].collect()}
    assert volume["10:00:05"]["packet_bytes"] == 4500
    entropy = {r["entropy_time"]: r for r in tables["entropyTime"].collect()}
    assert entropy["10:00:04"]["entropy_srcip"] == pytest.approx(1.386294, abs=TOL)
    text = detect(packets, golden.HOST).reports(as_strings=True)["entropyTime"]
    assert all(t == "string" for _, t in text.dtypes)


def test_text_log_round_trip(spark):
    import os
    import tempfile

    from netentropy.sources.logs import read_log_files, read_packet_log, quarantine_lines

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "capture.tsv")
    with open(path, "w") as fh:
        fh.write(golden.LOG.replace("|", "\t") + "\n")
    packets = read_packet_log(spark, path)
    got = {r["bucket"]: r for r in closed_profile(packets, golden.HOST).collect()}
    assert got["10:00:04"]["in_src_ip"] == pytest.approx(1.386294, abs=TOL)
    assert got["10:00:00"]["bytes"] == 2160
    with open(path, "a") as fh:
        fh.write("not\ta\tpacket\n")  # a made-up bad line
    with pytest.raises(Exception, match="unparseable log line"):
        read_packet_log(spark, path).count()
    assert read_packet_log(spark, path, on_bad="drop").count() == 24
    assert quarantine_lines(read_log_files(spark, path), ["file_name"]).count() == 1
