"""Ordering against brute force, restart safety of the stores and streams, and file sinks."""

import os
import random

import pytest
from pyspark.sql import functions as F

from couponspark.operators import online as on
from couponspark.operators.incremental import LoadStore
from couponspark.operators.ordering import global_rank, top_k_per_group
from couponspark.sources import logs
from couponspark.streaming import online as so


def test_global_rank_matches_sorting(spark):
    rng = random.Random(7)
    # One ratio value is shared by a third of the rows; ids break the ties.
    rows = [(i, 0.5 if i % 3 == 0 else round(rng.random(), 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "merchant_id long, pos_ratio double").repartition(5)
    ranked = global_rank(df, on.ratio_order()).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["merchant_id"], r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        (m, i + 1) for i, (m, _) in enumerate(want)
    ]


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(g, f"c{rng.randint(0, 40)}", rng.randint(1, 9)) for g in range(4) for _ in range(60)]
    df = spark.createDataFrame(rows, "g int, c string, n int").dropDuplicates(["g", "c"])
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("c").asc()], 5).collect()
    for g in range(4):
        mine = sorted([(r.n, r.c) for r in df.collect() if r.g == g], key=lambda t: (-t[0], t[1]))[:5]
        assert sorted([(r["rank"], r.c) for r in got if r.g == g]) == [(i + 1, c) for i, (_, c) in enumerate(mine)]


def _lines(spark, tables):
    return logs.read_table(spark, tables, "online_lines")


def test_merging_the_same_files_twice_changes_nothing(spark, scratch, odd):
    store = LoadStore(spark, os.path.join(scratch, "store"), buckets=4)
    store.initialize_counts(on.merchant_consumption(logs.online_log(spark, odd)))
    assert store.apply_lines(_lines(spark, odd)) is not None
    first = sorted(tuple(r) for r in store.counts().collect())
    assert store.apply_lines(_lines(spark, odd)) is None
    assert sorted(tuple(r) for r in store.counts().collect()) == first


def test_a_run_without_commit_is_invisible_and_redone(spark, scratch, odd):
    store = LoadStore(spark, os.path.join(scratch, "store"), buckets=4)
    lines = _lines(spark, odd)
    some = lines.select("file_name").distinct().orderBy("file_name").limit(2)
    part = lines.join(some, "file_name", "left_semi")
    # An interrupted run: records written, ledger never committed.
    original_commit = store._commit
    store._commit = lambda run, files: None
    store.apply_lines(part, update_counts=False)
    store._commit = original_commit
    assert store.records() is None or store.records().count() == 0
    store.apply_lines(lines, update_counts=False)
    loaded = store.records()
    assert loaded.count() == loaded.select("file_name", "line_no").distinct().count()
    files = lines.select("file_name").distinct().count()
    assert store.ledger().filter("file_name IS NOT NULL").select("file_name").distinct().count() == files


def test_count_stream_survives_a_restart(spark, scratch, sf0001):
    raw = logs.read_table(spark, sf0001, "online_log")
    landing = os.path.join(scratch, "landing")
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    halves[0].write.parquet(os.path.join(landing, "a"))
    table = so.coupon_use_count_table(spark, os.path.join(scratch, "result"))
    checkpoint = os.path.join(scratch, "checkpoint")
    stream_dir = os.path.join(landing, "a")
    so.run_to_end(so.start_counting(so.online_stream(spark, stream_dir), table, so.coupon_use_partials, checkpoint))
    # More files land in the same folder; the restarted stream reads only those.
    halves[1].write.mode("append").parquet(stream_dir)
    so.run_to_end(so.start_counting(so.online_stream(spark, stream_dir), table, so.coupon_use_partials, checkpoint))
    batch = on.coupon_use_counts(logs.normalize_online(raw))
    assert sorted(tuple(r) for r in table.current().collect()) == sorted(tuple(r) for r in batch.collect())


def test_line_stream_restart_loads_each_file_once(spark, scratch, odd):
    from couponspark.sources.landing import classify_lines, parse_good
    from couponspark.streaming import landing as sl

    lines = logs.read_table(spark, odd, "online_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = os.path.join(scratch, "lines")
    first = lines.filter(F.col("file_name").isin(names[: len(names) // 2]))
    rest = lines.filter(~F.col("file_name").isin(names[: len(names) // 2]))
    first.repartition(2, "file_name").write.parquet(landing)
    store = LoadStore(spark, os.path.join(scratch, "store"), buckets=4)
    checkpoint = os.path.join(scratch, "checkpoint")
    so.run_to_end(sl.start_line_loading(sl.lines_stream(spark, landing), store, checkpoint))
    rest.repartition(2, "file_name").write.mode("append").parquet(landing)
    # The same files land again under a new name: the ledger must skip them.
    first.repartition(1, "file_name").write.mode("append").parquet(landing)
    so.run_to_end(sl.start_line_loading(sl.lines_stream(spark, landing), store, checkpoint))
    want = sorted(tuple(r) for r in parse_good(classify_lines(lines)).collect())
    assert sorted(tuple(r) for r in store.records().collect()) == want


def test_scoring_stream_restart_scores_each_receipt_once(spark, scratch, odd):
    from couponspark.plans import modeling
    from couponspark.streaming import landing as sl

    model = modeling.fitted(spark, odd, "decision_tree")
    history = modeling.prepared(spark, odd).history
    raw = logs.read_table(spark, odd, "scoring_receipts")
    landing = os.path.join(scratch, "receipts")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    a.write.parquet(landing)
    out, checkpoint = os.path.join(scratch, "scores"), os.path.join(scratch, "checkpoint")
    so.run_to_end(sl.start_scoring(sl.scoring_stream(spark, landing), model, history, out, checkpoint))
    b.write.mode("append").parquet(landing)
    so.run_to_end(sl.start_scoring(sl.scoring_stream(spark, landing), model, history, out, checkpoint))
    assert sl.scored_rows(spark, out).count() == raw.count()


def test_stream_job_resumes_from_its_folder(spark, scratch, sf0001):
    from couponspark.plans import streams

    raw = logs.read_table(spark, sf0001, "online_log")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    early, late = raw.randomSplit([0.6, 0.4], seed=5)
    early.write.parquet(landing)
    streams.merchant_consumption_stream(spark, landing, out)
    late.write.mode("append").parquet(landing)
    table = streams.merchant_consumption_stream(spark, landing, out)
    batch = on.merchant_consumption(logs.normalize_online(raw))
    assert sorted(map(tuple, table.current().collect())) == sorted(map(tuple, batch.collect()))


def _closed_days_by_rule(files, jitter_ms, allowance_ms):
    """The watermark rule applied file by file in plain Python."""
    day_ms = 86_400_000
    watermark, counts, reported = 0, {}, {}
    for rows in files:
        for day in sorted(counts):
            if watermark > day + day_ms + allowance_ms:
                reported[day] = (counts.pop(day), watermark)
        for day, arrived in rows:
            if day is None or arrived <= watermark or watermark > day + day_ms + allowance_ms:
                continue
            counts[day] = counts.get(day, 0) + 1
        watermark = max(watermark, max(a for _, a in rows) - jitter_ms)
    return reported


def test_watermarked_days_follow_the_rule(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from couponspark.plans import streams
    from couponspark.sources import schemas

    def at(day, hour=0):
        return dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1, hours=hour)

    # Made-up online records, one list per landed file: (use day or None, arrival).
    files = [
        [("20160101", at(1, 10)), ("20160101", at(1, 10)), (None, at(1, 10)), ("20160105", at(1, 10))],
        [("20160101", at(8, 12)), ("20160110", at(8, 12))],
        [(None, at(12))],
        # Late for a closed day, a day never seen but long closed, and an arrival behind the clock.
        [("20160101", at(12, 1)), ("20151220", at(12, 1)), ("20160110", at(11, 22))],
        [(None, at(25))],
        [(None, at(25, 1))],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    arrow_schema = pa.schema([
        ("user_id", pa.int64()), ("merchant_id", pa.int64()), ("action", pa.int32()), ("coupon_id", pa.string()),
        ("discount_rate", pa.string()), ("date_received", pa.string()), ("date_used", pa.string()),
        ("ingested_at", pa.timestamp("us", tz="UTC")),
    ])
    for i, rows in enumerate(files):
        records = [(7, 3, 1, "c1" if used else "null", "null", "20160101", used or "null", arrived)
                   for used, arrived in rows]
        path = os.path.join(landing, f"file{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(arrow_schema.names, r)) for r in records], arrow_schema), path)
        # Landing order is modification order.
        os.utime(path, (1_500_000_000 + i, 1_500_000_000 + i))
    assert spark.read.schema(schemas.RAW_ONLINE).parquet(landing).count() == sum(map(len, files))

    def ms(t):
        return int(t.timestamp() * 1000)

    def day_ms(text):
        return ms(dt.datetime.strptime(text, "%Y%m%d").replace(tzinfo=dt.timezone.utc))

    by_rule = _closed_days_by_rule(
        [[(None if d is None else day_ms(d), ms(a)) for d, a in rows] for rows in files],
        3_600_000, 7 * 86_400_000,
    )
    daily = streams.daily_redemption_stream(spark, landing, os.path.join(scratch, "job"), files_per_batch=1)
    got = {
        day_ms(r.event_day.strftime("%Y%m%d")): (r.redemptions, ms(r.closed_at.replace(tzinfo=dt.timezone.utc)))
        for r in daily.collect()
    }
    assert {d: c for d, (c, _) in by_rule.items()} == {
        day_ms("20160101"): 3, day_ms("20160105"): 1, day_ms("20160110"): 1,
    }
    assert {d: c for d, (c, _) in got.items()} == {d: c for d, (c, _) in by_rule.items()}
    assert got == by_rule


def test_compacted_count_table_keeps_the_same_totals(spark, scratch, sf0001):
    raw = logs.read_table(spark, sf0001, "online_log")
    landing = os.path.join(scratch, "landing")
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=11)
    table = so.merchant_class_table(spark, os.path.join(scratch, "result"))
    checkpoint = os.path.join(scratch, "checkpoint")
    want = sorted(map(tuple, on.merchant_consumption(logs.normalize_online(raw)).collect()))
    # Nothing has been written yet.
    assert table.compact() is None
    for i, part in enumerate(parts):
        part.repartition(3).write.mode("append").parquet(landing)
        so.run_to_end(so.start_counting(so.online_stream(spark, landing), table, so.merchant_class_partials,
                                        checkpoint))
        through = table.compact()
        assert through is not None
        if i < len(parts) - 1:
            # A second compaction with no new batch has nothing to fold.
            assert table.compact() is None
    assert table.snapshots.newest() == through
    assert sorted(map(tuple, table.current().collect())) == want


def test_batch_folders_read_one_committed_attempt_per_batch(spark, scratch):
    from couponspark.streaming.batches import BatchFolders

    folders = BatchFolders(spark, os.path.join(scratch, "out"))
    assert folders.rows() is None and folders.newest() is None
    first = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    second = spark.createDataFrame([(3, "z")], "k long, v string")
    folders.write(first, 0)
    # A restart replays batch 0: both attempts are committed, one is read.
    folders.write(first, 0)
    folders.write(second, 1)
    # An attempt that stopped before its commit row is never read.
    second.write.parquet(os.path.join(scratch, "out", "batch_id=2", "attempt=aunfinished"))
    assert folders.newest() == 1
    got = sorted((r.batch_id, r.k, r.v) for r in folders.rows().collect())
    assert got == [(0, 1, "x"), (0, 2, "y"), (1, 3, "z")]
    assert sorted((r.batch_id, r.k) for r in folders.rows(after=0).collect()) == [(1, 3)]
    assert sorted((r.batch_id, r.k) for r in folders.rows(through=0).collect()) == [(0, 1), (0, 2)]


def test_merge_rewrites_only_the_touched_buckets(spark, scratch, odd):
    from couponspark.sources.landing import classify_lines, parse_good

    root = os.path.join(scratch, "store")
    store = LoadStore(spark, root, buckets=8)
    store.initialize_counts(on.merchant_consumption(logs.online_log(spark, odd)))
    lines = logs.read_table(spark, odd, "online_lines")
    first = sorted(r.file_name for r in lines.select("file_name").distinct().collect())[0]
    # A small delivery built for the test: the header and first two lines of one file, renamed.
    delivered = lines.filter((F.col("file_name") == first) & (F.col("line_no") <= 3)).withColumn(
        "file_name", F.lit("incoming/online_small_test.csv"))
    run = store.apply_lines(delivered)
    written = {r.bucket for r in spark.read.parquet(os.path.join(root, "manifest", f"run={run}")).collect()}
    merchants = parse_good(classify_lines(delivered)).select("merchant_id").distinct()
    want = {r.b for r in merchants.selectExpr("CAST(pmod(xxhash64(merchant_id), 8) AS INT) AS b").collect()}
    assert written == want and len(written) < 8
    everything = logs.online_log(spark, odd).select("merchant_id", "coupon_id", "date_used").unionByName(
        parse_good(classify_lines(delivered)).select("merchant_id", "coupon_id", "date_used"))
    assert sorted(map(tuple, store.counts().collect())) == sorted(map(tuple, on.merchant_consumption(everything).collect()))
