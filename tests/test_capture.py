"""Capture files read line by line: byte-order mark, carriage returns, blank
lines and a cut-off last line."""

import os
import tempfile

from tidewire.operators.capture import classify_lines, file_counters
from tidewire.sources.capture_files import read_capture_files

GOOD = ('{"stream":"btcusdt@bookTicker","data":{"u":1001,"s":"btcusdt","b":"1.00000000",'
        '"B":"0.50000000","a":"1.10000000","A":"1.25000000"}}')


def test_lines_and_numbers(spark):
    root = tempfile.mkdtemp(prefix="capture-")
    os.makedirs(os.path.join(root, "landing", "feed", "2026-08-09"))
    first = os.path.join(root, "landing", "feed", "2026-08-09", "capture-000-00000.jsonl")
    with open(first, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff" + GOOD + "\r\n" + "\r\n" + GOOD + "\r\n" + GOOD[:30])
    second = os.path.join(root, "landing", "feed", "2026-08-09", "capture-000-00001.jsonl")
    with open(second, "w", encoding="utf-8", newline="") as fh:
        fh.write(GOOD + "\n\n")
    os.utime(first, (1786300000, 1786300000))
    lines = read_capture_files(spark, root)
    rows = sorted((r.path, r.line_no, r.line) for r in lines.collect())
    assert [(p.split("/")[-1], n) for p, n, _ in rows] == [
        ("capture-000-00000.jsonl", 1), ("capture-000-00000.jsonl", 2), ("capture-000-00000.jsonl", 3),
        ("capture-000-00000.jsonl", 4), ("capture-000-00001.jsonl", 1), ("capture-000-00001.jsonl", 2)]
    assert rows[0][0] == "landing/feed/2026-08-09/capture-000-00000.jsonl"
    statuses = {(r.path.split("/")[-1], r.line_no): r.status for r in classify_lines(lines).collect()}
    assert statuses == {
        ("capture-000-00000.jsonl", 1): "accepted", ("capture-000-00000.jsonl", 2): "malformed_json",
        ("capture-000-00000.jsonl", 3): "accepted", ("capture-000-00000.jsonl", 4): "malformed_json",
        ("capture-000-00001.jsonl", 1): "accepted", ("capture-000-00001.jsonl", 2): "malformed_json"}
    counts = {r.path.split("/")[-1]: r for r in file_counters(classify_lines(lines)).collect()}
    assert counts["capture-000-00000.jsonl"].received == 4
    assert counts["capture-000-00000.jsonl"].undecodable == 2
    times = {r.path.split("/")[-1]: r.modified_at for r in lines.collect()}
    assert str(times["capture-000-00000.jsonl"]) == "2026-08-09 18:26:40"


def test_files_read_in_many_splits_keep_exact_line_numbers(spark, tmp_path):
    """Made-up lines of many lengths, some longer than a split."""
    import random
    rnd = random.Random(3)
    wanted = {}
    for name in ("a.jsonl", "b.jsonl", "empty.jsonl"):
        lines = [f"{k}:" + rnd.choice(["", "x", "é" * 40, "y" * 3000]) + rnd.choice(["", "\r"]) for k in range(400 if name != "empty.jsonl" else 0)]
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines)[:-1].encode())
        wanted |= {(name, k + 1): line for k, line in enumerate(lines)}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000b")
    try:
        lines = read_capture_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        assert {(r.path, r.line_no): r.line for r in lines.collect()} == wanted
    finally:
        spark.conf.set(key, before)
