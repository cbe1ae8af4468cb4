"""Delivered files: quoted fields, deliveries without good records, and stores opened again."""

from couponspark.operators.incremental import LoadStore
from couponspark.sources.landing import classify_lines

# Made-up lines in the layout of delivered files.
GOOD = "1,2,0,77,20:5,20160601,null"


def _lines(spark, *lines, file_name="a.csv"):
    rows = [(file_name, k, line) for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_quoted_fields(spark):
    lines = _lines(
        spark, '1,2,0,77,"20,5",20160601,null', '1,2,0," 77 ", "a ""b""" ,20160601,', '1,2,0,77,"20:5",20160601,null\r', '1,2,0,77,"20,5,20160601,null'
    )
    got = {r.line_no: (r.kind, r.fields) for r in classify_lines(lines).collect()}
    assert got[1] == ("good", ["1", "2", "0", "77", "20,5", "20160601", "null"])
    assert got[2] == ("good", ["1", "2", "0", "77", 'a "b"', "20160601", ""])
    assert got[3] == ("good", ["1", "2", "0", "77", "20:5", "20160601", "null"])
    assert got[4][0] == "bad" and len(got[4][1]) == 8  # the quote never ends


def test_delivery_without_good_records_does_not_block_the_store(spark, scratch):
    store = LoadStore(spark, f"{scratch}/store")
    assert store.apply_lines(_lines(spark, "x,y,z"))
    assert store.counts().count() == 0 and store.quarantine().count() == 1
    assert store.apply_lines(_lines(spark, "x,y,z")) is None
    assert store.apply_lines(_lines(spark, GOOD, file_name="b.csv"))
    assert [r.merchant_id for r in store.counts().collect()] == [2]


def test_store_keeps_its_bucket_count(spark, scratch):
    first = LoadStore(spark, f"{scratch}/store", buckets=4)
    first.apply_lines(_lines(spark, *[f"1,{m},0,77,20:5,20160601,null" for m in range(8)]))
    again = LoadStore(spark, f"{scratch}/store")
    again.apply_lines(_lines(spark, *[f"1,{m},0,77,20:5,20160601,null" for m in range(8)], file_name="b.csv"))
    assert again.buckets == 4
    assert sorted((r.merchant_id, r.neg_count) for r in again.counts().collect()) == [(m, 2) for m in range(8)]


def test_run_that_stops_before_its_commit_is_redone(spark, scratch, monkeypatch):
    store = LoadStore(spark, f"{scratch}/store")
    commit = LoadStore._commit
    monkeypatch.setattr(LoadStore, "_commit", lambda *a: 1 / 0)
    try:
        store.apply_lines(_lines(spark, GOOD))
    except ZeroDivisionError:
        pass
    monkeypatch.setattr(LoadStore, "_commit", commit)
    assert store.counts().count() == 0
    store.apply_lines(_lines(spark, GOOD))
    assert [r.neg_count for r in store.counts().collect()] == [1]
