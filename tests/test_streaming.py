"""Streaming jobs on small extract files built here (made-up tickets), with restarts and replays."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tixflow.sources.tables import INCIDENTES_SCHEMA
from tixflow.streaming import bursts, upsert, volume
from tixflow.streaming.source import read_batches, run_to_end

D = dt.datetime


def _row(numero, aberto, extraido, status="Encerrado", pai=None, grupo="Grupo01", encerrado=None, dur=60):
    # made-up ticket extract for the test
    return (numero, "3 - Média", None, None, None, grupo, None, aberto, None, encerrado, dur, None, None, None,
            "Manual", pai, status, True, None, extraido)


def _write(spark, folder, i, rows):
    path = os.path.join(folder, f"extract-{i:04d}.parquet")
    pq.write_table(spark.createDataFrame(rows, INCIDENTES_SCHEMA).toArrow(), path)
    os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))


BATCHES = [
    [_row("INC1", D(2025, 1, 1, 10), D(2025, 1, 1, 12), "Aguardando Problema"),
     _row("INC2", D(2025, 1, 1, 11), D(2025, 1, 2, 9)),
     _row("INC2", D(2025, 1, 1, 11), D(2025, 1, 2, 9))],                       # repeated row
    [_row("INC1", D(2025, 1, 1, 10), D(2025, 1, 5, 8), "Encerrado", encerrado=D(2025, 1, 5, 7), dur=120),
     _row("INC3", D(2025, 1, 2, 10), D(2025, 1, 20, 8))],                       # first extract 18 days late
    [_row("INC4", D(2025, 1, 2, 23), D(2025, 1, 9, 12)),
     _row("INC1", D(2025, 1, 1, 10), D(2025, 1, 3, 8), "Aguardando Problema")],  # older extract arriving late
]


def _brute_volume(rows, lateness=7):
    first = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        first.setdefault(r[0], r)
    out = {}
    for r in first.values():
        d = r[7].date()
        late = r[-1] > dt.datetime.combine(d + dt.timedelta(days=1 + lateness), dt.time())
        n, a = out.get(d, (0, 0))
        out[d] = (n + (0 if late else 1), a + (1 if late else 0))
    return {d: v for d, v in out.items() if v[0] > 0}


def test_volume_stream_restart_neither_loses_nor_double_counts(spark):
    base = tempfile.mkdtemp(prefix="tixflow-vol-")
    src, state, ckpt = (os.path.join(base, x) for x in ("src", "state", "ckpt"))
    os.makedirs(src)
    _write(spark, src, 0, BATCHES[0])
    _write(spark, src, 1, BATCHES[1])
    run_to_end(volume.start_volume_stream(spark, src, state, ckpt))
    _write(spark, src, 2, BATCHES[2])
    run_to_end(volume.start_volume_stream(spark, src, state, ckpt))   # restart from the checkpoint
    got = {r.ds: (r.n, r.atrasados) for r in volume.volume_result(spark, state).collect()}
    assert got == _brute_volume([r for b in BATCHES for r in b])


def test_volume_batch_replay_is_idempotent(spark):
    state = tempfile.mkdtemp(prefix="tixflow-replay-")
    df = spark.createDataFrame(BATCHES[0], INCIDENTES_SCHEMA)
    volume.process_batch(spark, df, 0, state, 7)
    volume.process_batch(spark, df, 0, state, 7)
    assert volume.volume_result(spark, state).agg(F.sum("n")).first()[0] == 2


def test_upsert_stream_keeps_latest_extract(spark):
    base = tempfile.mkdtemp(prefix="tixflow-ups-")
    src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    os.makedirs(src)
    for i, b in enumerate(BATCHES):
        _write(spark, src, i, b)
    run_to_end(upsert.start_upsert_stream(spark, src, table, ckpt))
    got = {r.numero: (r.status, r.extraido_em) for r in upsert.current_table(spark, table).collect()}
    assert got["INC1"] == ("Encerrado", D(2025, 1, 5, 8))
    assert set(got) == {"INC1", "INC2", "INC3", "INC4"}


def test_burst_stream_counts_distinct_children_in_sliding_windows(spark):
    base = tempfile.mkdtemp(prefix="tixflow-burst-")
    src, state, ckpt = (os.path.join(base, x) for x in ("src", "state", "ckpt"))
    os.makedirs(src)
    start = D(2025, 3, 1, 10, 15)
    kids = [_row(f"K{i:03d}", start + dt.timedelta(minutes=5 * i), D(2025, 3, 2), pai="INC9P") for i in range(24)]
    _write(spark, src, 0, kids[:12])
    _write(spark, src, 1, kids[12:] + kids[:2])           # two repeated children
    run_to_end(bursts.start_burst_stream(spark, src, state, ckpt, min_children=20))
    got = {(r.inicio_janela, r.filhos) for r in bursts.burst_result(spark, state).collect()}
    # children open 10:15..12:10 every 5 minutes: windows starting 07:00..10:00 hold all 24,
    # the 06:00-12:00 window holds the 21 opened before noon, the 11:00 window only 15
    assert got == {(D(2025, 3, 1, h), 24) for h in (7, 8, 9, 10)} | {(D(2025, 3, 1, 6), 21)}


def test_upsert_rewrites_only_touched_blocks(spark):
    table = tempfile.mkdtemp(prefix="tixflow-blocks-")
    old = [_row(f"INC00000{i:05d}", D(2025, 1, 1, 10), D(2025, 1, 2)) for i in (1, 2, 20001)]
    upsert.process_batch(spark, spark.createDataFrame(old, INCIDENTES_SCHEMA), 0, table)
    late = [_row("INC0000000002", D(2025, 1, 1, 10), D(2025, 1, 9), "Encerrado")]
    upsert.process_batch(spark, spark.createDataFrame(late, INCIDENTES_SCHEMA), 1, table)
    written = spark.read.parquet(os.path.join(table, "batch=000000000001"))
    assert [r.numero for r in written.collect()] == ["INC0000000002"]
    cur = {r.numero: r.extraido_em for r in upsert.current_table(spark, table).collect()}
    assert cur == {"INC0000000001": D(2025, 1, 2), "INC0000000002": D(2025, 1, 9), "INC0000020001": D(2025, 1, 2)}


def test_files_of_a_batch_do_not_grow_with_the_spread_of_ticket_numbers(spark):
    table, state = tempfile.mkdtemp(prefix="tixflow-spread-"), tempfile.mkdtemp(prefix="tixflow-spread-")
    rows = [_row(f"INC{i * 10_000:010d}", D(2025, 1, 1, 10), D(2025, 1, 2)) for i in range(60)]
    batch = spark.createDataFrame(rows, INCIDENTES_SCHEMA)
    upsert.process_batch(spark, batch, 0, table)
    volume.process_batch(spark, batch, 0, state, 7)
    for root in (table, os.path.join(state, "seen")):
        files = [f for _, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
        assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert upsert.current_table(spark, table).count() == 60


def test_a_table_without_batches_is_empty_and_needs_no_python_worker(spark, tmp_path):
    found = read_batches(spark, str(tmp_path / "none"), INCIDENTES_SCHEMA)
    assert found.isEmpty() and found.dtypes == spark.createDataFrame([], INCIDENTES_SCHEMA).dtypes
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert read_batches(spark, str(tmp_path / "none"), "a long, b string").dtypes == [("a", "bigint"), ("b", "string")]
