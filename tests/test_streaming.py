"""Streaming jobs against batch: frames arrive as several files in seq order,
with a stored copy split across two files; a restart adds nothing."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidewire.operators.classify import classify
from tidewire.operators.dedup import dedup_events
from tidewire.operators.envelopes import envelopes
from tidewire.operators.ordered import running
from tidewire.operators.typed import one_per_seq
from tidewire.sources.tables import table_path
from tidewire.streaming import frames as sm


@pytest.fixture(scope="module")
def arrival(small_dir):
    """The sample frames written as 4 files in seq order (test input)."""
    table = pq.read_table(table_path(small_dir, "frames")).sort_by("seq")
    folder = tempfile.mkdtemp(prefix="arrival-")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(4):
        part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        if i > 0:  # the previous file's last frame is stored again in this one
            part = pa.concat_tables([table.slice(cuts[i] - 1, 1), part])
        path = os.path.join(folder, f"frames-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


@pytest.fixture(scope="module")
def batch(spark, arrival):
    from tidewire.schemas import FRAMES
    return classify(spark.read.schema(FRAMES).parquet(arrival)).cache()


def test_dedup_stream_keeps_every_timely_event_once(spark, arrival, batch):
    work = tempfile.mkdtemp(prefix="dedup-")
    delay_us = 10 * 60 * 1_000_000
    report = sm.dedup_streams(spark, arrival, f"{work}/out", f"{work}/cp", delay="10 minutes")
    got = spark.read.parquet(report.output_paths[0]).unionByName(spark.read.parquet(report.output_paths[1]))
    rows = got.select("event_id", "seq").collect()
    ids = [r.event_id for r in rows]
    assert len(ids) == len(set(ids))
    env = envelopes(batch)
    kept = dedup_events(env)
    assert set(ids) <= {r.event_id for r in kept.select("event_id").collect()}
    # an event is timely when its first copy is not more than the delay behind
    # any accepted frame of its type with a lower seq
    first = one_per_seq(env.select("seq", "event_type", "occurred_at", "event_id"))
    prior = running(first, "seq", {"prior": ("max", F.unix_micros("occurred_at"))}, by=("event_type",),
                    inclusive=False)
    late = prior.filter(F.unix_micros("occurred_at") < F.col("prior") - F.lit(delay_us))
    timely = kept.join(late.select("event_id").distinct(), "event_id", "left_anti")
    assert {r.event_id for r in timely.select("event_id").collect()} <= set(ids)


@pytest.fixture(scope="module")
def shuffled(small_dir):
    """The sample frames as a table stored in a folder, dealt over four files so
    that each file has every fourth seq, starting at 0 (test input)."""
    table = pq.read_table(table_path(small_dir, "frames")).sort_by("seq")
    seq = pa.array([1000 * (s - table["seq"][0].as_py()) for s in table["seq"].to_pylist()], pa.int64())
    table = table.set_column(table.schema.get_field_index("seq"), "seq", seq)
    folder = tempfile.mkdtemp(prefix="interleaved-")
    os.mkdir(table_path(folder, "frames"))
    for i in range(4):
        path = os.path.join(table_path(folder, "frames"), f"part-{i}.parquet")
        pq.write_table(table.take(pa.array(range(i, table.num_rows, 4))), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


def test_guard_rejects_one_wrong_clock_and_lands_the_rest(spark, tmp_path):
    """Made-up trades of one second each; the first claims a time in 2096."""
    first = 1_786_292_575_000
    frames = []
    for i in range(40):
        at = 3_976_214_400_000 if i == 0 else first + i * 1000
        frames.append((i, (first + i * 1000) * 1000, '{"stream":"abcusdt@aggTrade","data":{"e":"aggTrade","E":%d,"s":"ABCUSDT","a":%d,"p":"1.5",'
                       '"q":"2","f":1,"l":1,"T":%d,"m":true}}' % (at, i, at)))
    folder = str(tmp_path)
    os.mkdir(table_path(folder, "frames"))
    for k in range(4):
        part = frames[10 * k:10 * k + 10]
        path = os.path.join(table_path(folder, "frames"), f"part-{k}.parquet")
        pq.write_table(pa.table({"seq": pa.array([r[0] for r in part], pa.int64()),
                                 "received_at": pa.array([r[1] for r in part], pa.timestamp("us", "UTC")),
                                 "value": [r[2] for r in part]}), path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
    rejected_dir = f"{folder}/rejected"
    landed = sm.guarded_stream_landing(spark, folder, base_dir=f"{folder}/store", rejected_dir=rejected_dir, checkpoint_dir=f"{folder}/cp",
                                       max_files_per_trigger=1)
    assert landed.count() == 39
    (record,) = spark.read.json(rejected_dir).collect()
    assert (record.seq, record.status, record.errors) == (0, "invalid_payload", ["trade_time_ms:implausible_time"])
    again = sm.guarded_stream_landing(spark, folder, base_dir=f"{folder}/store", rejected_dir=rejected_dir, checkpoint_dir=f"{folder}/cp",
                                       max_files_per_trigger=1)
    assert again.count() == 39


def test_a_backlog_of_small_files_costs_few_batches_and_files(spark, small_dir, tmp_path):
    """The sample frames in eight files: one micro-batch, and a few files per hour."""
    table = pq.read_table(table_path(small_dir, "frames")).sort_by("seq")
    os.mkdir(table_path(str(tmp_path), "frames"))
    for i in range(8):
        pq.write_table(table.take(pa.array(range(i, table.num_rows, 8))), os.path.join(table_path(str(tmp_path), "frames"), f"part-{i}.parquet"))
    landed = sm.stream_rejected_landing(spark, str(tmp_path), f"{tmp_path}/rejected", f"{tmp_path}/cp")
    assert len(os.listdir(f"{tmp_path}/cp/commits")) <= 2 * 2  # a batch, perhaps an empty one, and their checksums
    files = landed.select("ingest_hour", F.input_file_name().alias("file")).distinct().groupBy("ingest_hour").count()
    assert files.agg(F.max("count")).first()[0] <= 4
