import datetime as dt
import os

from tessera.plans import trips

TRIP_DDL = ("trip_id bigint, duration bigint, start_date string, start_station string, start_terminal bigint, "
            "end_date string, end_station string, end_terminal bigint, bike_no bigint, subscriber_type string, "
            "zip_code string, source_file string")


def _tables(spark, folder):
    # Made-up trips: a copy, bad dates, a missing duration, an unknown terminal and a round trip.
    rows = [
        (1, 60, "8/29/2013 9:05", "A", 10, "8/29/2013 9:06", "B", 20, 7, "Subscriber", "94107", "m1"),
        (1, 60, "8/29/2013 9:05", "A", 10, "8/29/2013 9:06", "B", 20, 7, "Subscriber", "94107", "m1"),
        (2, 120, "13/40/2014 5:40", "A", 10, "1/1/2014 5:42", "B", 20, 8, "customer", None, "m1"),
        (3, None, "2/28/2014 23:59", "B", 20, "3/1/2014 0:01", "A", 10, 9, "Customer", "nil", "m2"),
        (4, 30, "2/29/2015 1:00", "B", 20, "3/1/2015 1:01", "A", 10, 9, "Customer", "x", "m2"),
        (5, 45, "12/31/2014 23:59", " A", 10, "1/1/2015 0:00", "Z", 99, 3, " Subscriber", "94107", "m3"),
        (6, 10, "1/2/2015 10:00", "B", 20, "1/2/2015 10:00", "B", 20, 3, "Subscriber", "94107", "m3"),
        (7, -5, "1/2/2015 10:00", "B", 20, "1/2/2015 10:01", "A", 10, 3, "Subscriber", "94107", "m3"),
    ]
    spark.createDataFrame(rows, TRIP_DDL).write.parquet(os.path.join(folder, "trip_log.parquet"))
    stations = [(10, "A", 37.206411, -122.4, 12, "City", "8/6/2013"), (20, "B ", 1.0, 2.5, 19, "City", "8/6/2013"),
                (20, "B ", 1.0, 2.5, 19, "City", "8/6/2013")]
    spark.createDataFrame(stations, "station_id bigint, name string, lat double, long double, dockcount int, "
                                    "landmark string, installation string").write.parquet(
        os.path.join(folder, "dock_stations.parquet"))


def test_ingest_validates_and_quarantines(spark, scratch):
    _tables(spark, scratch)
    clean = {r.trip_id: r for r in trips.trip_ingest(spark, scratch).collect()}
    assert sorted(clean) == [1, 5, 6]
    assert clean[1].start_ts == dt.datetime(2013, 8, 29, 9, 5) and clean[5].end_ts == dt.datetime(2015, 1, 1, 0, 0)
    assert clean[5].start_station == " A" and clean[5].subscriber_type == " Subscriber"
    reasons = {r.trip_id: r.reason for r in trips.trip_quarantine(spark, scratch).collect()}
    assert reasons == {2: "bad start_date", 3: "missing duration", 4: "bad start_date", 7: "negative duration"}


def test_graph_jobs_on_small_tables(spark, scratch):
    _tables(spark, scratch)
    verts = {r.id: r for r in trips.station_vertices(spark, scratch).collect()}
    assert verts[10].lat_long == "37.206411,-122.4" and verts[20].name == "B " and len(verts) == 2
    out = {r.id: (r.out_degree, r.name) for r in trips.station_out_degrees(spark, scratch).collect()}
    assert out == {10: (3, "A"), 20: (4, "B ")}
    ins = {r.id: r.in_degree for r in trips.station_in_degrees(spark, scratch).collect()}
    assert ins == {20: 3, 10: 3, 99: 1}
    assert sum(r.degree for r in trips.station_degrees(spark, scratch).collect()) == 14
    edges = trips.trip_graph_build(spark, scratch)
    assert edges.count() == 7 and edges.select("trip_id").distinct().count() == 7
    months = {r.month_key: list(r.durations) for r in trips.secondary_sort_durations(spark, scratch).collect()}
    assert months == {"2013-8": [60, 60], "2014-12": [45], "2015-1": [-5, 10]}
    primes = {r.n: r.is_prime for r in trips.prime_flags(spark, scratch).collect()}
    assert primes[-5] is False and primes[10] is False and 60 in primes


def test_ingest_rerun_replaces_output(spark, scratch):
    _tables(spark, scratch)
    out = os.path.join(scratch, "ingested")
    first = trips.trip_ingest(spark, scratch, out_dir=out).count()
    second = trips.trip_ingest(spark, scratch, out_dir=out).count()
    assert first == second == 3
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 4


def test_trips_are_dealt_out_before_copies_are_dropped(spark, scratch):
    from tessera.operators.relational import drop_duplicates

    _tables(spark, scratch)
    rows = drop_duplicates(spark.read.parquet(os.path.join(scratch, "trip_log.parquet")), "trip_id")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted(r.trip_id for r in rows.collect()) == [1, 2, 3, 4, 5, 6, 7]
