import os
import tempfile

import pytest

from netentropy.jobs import profile_log_files
from netentropy.sources.logs import read_numbered_lines


@pytest.fixture
def small_pieces(spark):
    """Makes Spark read files in pieces of a few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(folder, texts):
    for capture, text in texts.items():
        os.makedirs(f"{folder}/capture_id={capture}")
        with open(f"{folder}/capture_id={capture}/log.txt", "wb") as file:
            file.write(text.encode())


def test_lines_of_split_files_are_numbered_in_file_order(spark, small_pieces):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up lines: blank ones, carriage returns, one longer than a piece, and a last one without an end.
    lines = {
        7: [f"line {i} é" * (i % 4) + ("\r" if i % 3 else "") for i in range(400)] + ["x" * 2000, "", "end"],
        8: ["only"], 9: ["", ""], 10: [str(i) for i in range(1000)],
    }
    write(folder, {k: "\n".join(v) + ("\n" if k != 7 else "") for k, v in lines.items()})
    rows = read_numbered_lines(spark, folder)
    assert rows.select("file_name").distinct().count() == 4
    got = {}
    for r in rows.collect():
        got.setdefault(r["capture_id"], {})[r["line_no"]] = r["line"]
    assert got == {k: dict(enumerate(v, 1)) for k, v in lines.items()}
