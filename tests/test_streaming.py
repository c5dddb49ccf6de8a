import os

from pyspark.sql import functions as F

from tessera.plans import streams


def _write_file(spark, folder, name, lines, t):
    df = spark.createDataFrame([(name, i + 1, v, t) for i, v in enumerate(lines)],
                               "source_file string, line_no bigint, value string, arrived_at string")
    df = df.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    df.coalesce(1).write.parquet(os.path.join(folder, f"log={name}"))


FILES = {
    "log_a.txt": (["  two leading", "", "a b a"], "2026-03-02 01:00:00"),
    "log_b.txt": (["b b", "a b a"], "2026-03-02 02:00:00"),
    "log_c.txt": (["c", "c", "c"], "2026-03-02 03:00:00"),
}


def test_landing_survives_restart(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    _write_file(spark, landing, "log_a.txt", *FILES["log_a.txt"])
    first = streams.ingest_lines(spark, landing, table, ckpt, files_per_batch=1)
    assert first.count() == 3
    _write_file(spark, landing, "log_b.txt", *FILES["log_b.txt"])
    _write_file(spark, landing, "log_c.txt", *FILES["log_c.txt"])
    # A restart with the same checkpoint takes only the new files.
    final = streams.ingest_lines(spark, landing, table, ckpt, files_per_batch=1)
    assert final.count() == 8
    again = streams.ingest_lines(spark, landing, table, ckpt, files_per_batch=1)
    assert again.count() == 8
    assert again.groupBy("source_file", "line_no").count().where("count > 1").count() == 0


def test_files_with_old_dates_land_after_a_restart(spark, scratch):
    import glob
    import time

    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    _write_file(spark, landing, "log_a.txt", *FILES["log_a.txt"])
    streams.ingest_lines(spark, landing, table, ckpt)
    _write_file(spark, landing, "log_b.txt", *FILES["log_b.txt"])
    old = time.time() - 10 * 86400
    for path in glob.glob(os.path.join(landing, "log=log_b.txt", "*.parquet")):
        os.utime(path, (old, old))
    for _ in range(2):
        assert streams.ingest_lines(spark, landing, table, ckpt).count() == 5


def test_per_batch_counts_equal_batch_operator(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, (lines, t) in FILES.items():
        _write_file(spark, landing, name, lines, t)
    got = {(r.source_file, r.word): r["count"] for r in
           streams.word_count_per_file(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                                       files_per_batch=1).collect()}
    assert got[("log_a.txt", "")] == 3
    assert got[("log_a.txt", "a")] == 2 and got[("log_b.txt", "a")] == 2 and got[("log_c.txt", "c")] == 3
    for name, (lines, _) in FILES.items():
        total = sum(v for (f, _), v in got.items() if f == name)
        assert total == sum(line.count(" ") for line in lines) + len(lines)
    by_len = {(r.source_file, r.length): r.words for r in
              streams.words_by_length_per_file(spark, landing, os.path.join(scratch, "out2"),
                                               os.path.join(scratch, "ck2"), files_per_batch=2).collect()}
    assert by_len[("log_b.txt", 1)] == "a,a,b,b,b"
    assert by_len[("log_a.txt", 0)] == ",,"
