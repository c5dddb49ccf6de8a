"""Jobs over the bike trip export (``trip_log``) and the station list (``dock_stations``).

Edges of the trip graph are trips from ``start_terminal`` to ``end_terminal``.
Rows of ``trip_log`` that share a trip id are exported copies of one trip, so
de-duplication works on the narrow projection (trip id and terminals) instead
of shuffling whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import concat_with, plain_decimal, year_month_key
from tessera.operators import graph, ordering, relational
from tessera.operators.numeric import prime_flags as prime_flag_rows
from tessera.session import fresh_dir
from tessera.sources.sinks import parquet_sink
from tessera.sources.tables import read_table

# Export date-time text: month/day/year hour:minute, no zero padding required.
TRIP_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


TRIP_TIME_FORMAT = "M/d/yyyy H:mm"


def trip_time_valid(col: str) -> Column:
    """True when the text is ``M/d/yyyy H:mm`` and names a real date and time."""
    c = F.col(col)
    return F.coalesce(c.rlike(TRIP_TIME) & F.try_to_timestamp(c, F.lit(TRIP_TIME_FORMAT)).isNotNull(),
                      F.lit(False))


def parse_trip_time(col: str) -> Column:
    """``M/d/yyyy H:mm`` text to ``timestamp_ntz`` (no time zone involved); NULL when invalid.

    The strict parse runs only behind the validity test, so bad text never
    raises; filters should test :func:`trip_time_valid`, which is cheaper.
    """
    return F.when(trip_time_valid(col), F.to_timestamp_ntz(F.col(col), F.lit(TRIP_TIME_FORMAT)))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_log")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dock_stations").dropDuplicates(["station_id"])


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)``: one edge per distinct trip."""
    return (_trips(spark, data_dir).select("trip_id", F.col("start_terminal").alias("src"),
                                           F.col("end_terminal").alias("dst"))
            .distinct().select("src", "dst"))


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dock_stations").select(F.col("station_id").alias("id")).distinct()


def station_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip edges whose both terminals are stations."""
    return graph.edges_between_vertices(trip_edges(spark, data_dir), station_ids(spark, data_dir))


def station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(src, dst)`` of stations with a trip between them, for jobs where the number of trips doesn't matter."""
    pairs = _trips(spark, data_dir).select(F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"))
    return graph.edges_between_vertices(pairs.distinct(), station_ids(spark, data_dir))


# ---- ingest and build -------------------------------------------------------------------------

def validate_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits raw trips into ``(clean, quarantine)``.

    Clean rows have parsed ``start_ts``/``end_ts``, a duration of at least 0 and
    both terminals; quarantined rows keep ``trip_id``, ``source_file`` and a
    ``reason``.
    """
    reason = (F.when(~trip_time_valid("start_date"), "bad start_date")
              .when(~trip_time_valid("end_date"), "bad end_date")
              .when(F.col("duration").isNull(), "missing duration")
              .when(F.col("duration") < 0, "negative duration")
              .when(F.col("start_terminal").isNull(), "missing start_terminal")
              .when(F.col("end_terminal").isNull(), "missing end_terminal"))
    checked = trips.withColumn("reason", reason)
    clean = (checked.where(F.col("reason").isNull()).drop("reason")
             .withColumns({"start_ts": F.to_timestamp_ntz("start_date", F.lit(TRIP_TIME_FORMAT)),
                           "end_ts": F.to_timestamp_ntz("end_date", F.lit(TRIP_TIME_FORMAT))}))
    quarantine = checked.where(F.col("reason").isNotNull()).select("trip_id", "source_file", "reason")
    return clean, quarantine


#: The columns of a trip export.
TRIP_FIELDS = ("trip_id bigint, duration bigint, start_date string, start_station string, start_terminal bigint, "
               "end_date string, end_station string, end_terminal bigint, bike_no bigint, subscriber_type string, "
               "zip_code string, source_file string")


def trip_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates the trip export, quarantines bad rows, writes one clean row per trip id.

    Both tables are written with overwrite, so a rerun replaces rather than
    doubles them.  Returns the clean table read back.
    """
    clean, quarantine = validate_trips(read_table(spark, data_dir, "trip_log", TRIP_FIELDS))
    # Rows sharing a trip id are exact copies, so a distinct over whole rows
    # (a hash aggregate on the row) keeps one row per trip id.
    clean = relational.drop_duplicates(clean, "trip_id").select(
        "trip_id", "duration", "start_ts", "start_station", "start_terminal", "end_ts", "end_station",
        "end_terminal", "bike_no", "subscriber_type", "zip_code", "source_file")
    base = out_dir or fresh_dir(spark, "trip-ingest")
    parquet_sink(quarantine, f"{base}/quarantine")
    parquet_sink(clean, f"{base}/trips")
    return spark.read.parquet(f"{base}/trips")


def station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with ``lat_long`` = 'lat,long' in shortest round-trip decimal form."""
    st = _stations(spark, data_dir)
    return st.select(
        F.col("station_id").alias("id"), "name",
        concat_with([plain_decimal("lat"), plain_decimal("long")], ",").alias("lat_long"),
        "dockcount", "landmark", "installation")


def trip_graph_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and saves the station trip graph; returns the edges.

    Exact duplicate stations and trips are dropped, columns renamed; vertices
    and edges are written as Parquet, replacing earlier output.
    """
    edges = relational.drop_duplicates(_trips(spark, data_dir), "trip_id").select(
        F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"), "trip_id", "start_date",
        "start_station", "end_date", "end_station", "bike_no", "subscriber_type", "zip_code")
    base = out_dir or fresh_dir(spark, "trip-graph")
    parquet_sink(station_vertices(spark, data_dir), f"{base}/vertices")
    parquet_sink(edges, f"{base}/edges")
    return spark.read.parquet(f"{base}/edges")


# ---- degrees and routes -----------------------------------------------------------------------

def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (src, dst) pairs, ties by src then dst."""
    return graph.top_routes(trip_edges(spark, data_dir), k).select("src", "dst", "n_trips", "rank")


def station_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degrees(trip_edges(spark, data_dir))


def station_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting at each terminal, with name and landmark where it is a station."""
    attrs = _stations(spark, data_dir).select(F.col("station_id").alias("id"), "name", "landmark")
    return graph.out_degrees(trip_edges(spark, data_dir)).join(attrs, "id", "left")


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(trip_edges(spark, data_dir))


def station_in_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ending and starting at every terminal, with the attributes of those that are stations."""
    stations = _stations(spark, data_dir).withColumnRenamed("station_id", "id")
    n_in, n_out = (F.coalesce(c, F.lit(0)).alias(c) for c in ("in_degree", "out_degree"))
    return (stations.join(graph.both_degrees(trip_edges(spark, data_dir)), "id", "full")
            .select("id", "name", "lat", "long", "dockcount", "landmark", "installation", n_in, n_out)
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def bike_relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(from_id, to_id, n_moves)``: how often bikes were carried between terminals outside of trips.

    A bike was moved when a trip starts elsewhere than the bike's trip before it ended.
    """
    trips = validate_trips(_trips(spark, data_dir))[0].select(
        "trip_id", "bike_no", "start_ts", "start_terminal", "end_terminal").distinct()
    trips = ordering.with_previous(trips.withColumn("day", F.to_date("start_ts")), "bike_no", "day", ["start_ts", "trip_id"],
                                   "end_terminal", "from_id")
    moves = trips.select("from_id", F.col("start_terminal").alias("to_id")).where("from_id <> to_id")
    return moves.groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("n_moves"))


def sink_station_ratio(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Terminals with the highest in/out ratio among those with both; ties by id."""
    best = graph.degree_ratio(trip_edges(spark, data_dir), k)
    return best.select("id", "in_degree", "out_degree", "degree_ratio", "rank")


# ---- structure ----------------------------------------------------------------------------------

def three_cycle_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.three_cycles(graph.collapse(station_graph_edges(spark, data_dir)))


def station_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triangle_counts(station_ids(spark, data_dir), station_links(spark, data_dir))


def pagerank_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station pair: number of edges and PageRank weight 1 / outdeg(src)."""
    w = graph.edge_weights(graph.collapse(station_graph_edges(spark, data_dir)))
    return w.select("src", "dst", F.col("w").alias("n_edges"), "weight")


def station_pagerank(spark: SparkSession, data_dir: str, reset: float = 0.15, tol: float = 0.01) -> DataFrame:
    weights = graph.collapse(station_graph_edges(spark, data_dir))
    return graph.pagerank(station_ids(spark, data_dir), weights, reset, tol)


def station_label_propagation(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    return graph.label_propagation(station_ids(spark, data_dir), station_graph_edges(spark, data_dir), rounds)


# ---- searches -----------------------------------------------------------------------------------

def _smallest_station(spark: SparkSession, data_dir: str) -> int:
    return station_ids(spark, data_dir).agg(F.min("id")).first()[0]


def landmark_shortest_paths(spark: SparkSession, data_dir: str, landmarks: list[int] | None = None) -> DataFrame:
    """Fewest trips from each station to each landmark (search on reversed edges)."""
    ids = station_ids(spark, data_dir)
    if landmarks is None:
        landmarks = [70, _smallest_station(spark, data_dir)]
    marks = spark.createDataFrame([(int(x),) for x in set(landmarks)], "id bigint").join(ids, "id", "left_semi")
    reversed_adj = station_links(spark, data_dir).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    found = graph.frontier_search(reversed_adj, marks.select(F.col("id").alias("root"), "id"))
    return found.select("id", F.col("root").alias("landmark"), F.col("hops").cast("int").alias("hops"))


def station_reachability(spark: SparkSession, data_dir: str, sources: list[int] | None = None) -> DataFrame:
    """(source, id) for every station reachable from each chosen source."""
    ids = station_ids(spark, data_dir)
    if sources is None:
        seeds = ids.orderBy("id").limit(6)
    else:
        seeds = spark.createDataFrame([(int(x),) for x in set(sources)], "id bigint").join(ids, "id", "left_semi")
    found = graph.frontier_search(station_links(spark, data_dir), seeds.select(F.col("id").alias("root"), "id"))
    return found.select(F.col("root").alias("source"), "id")


def bfs_to_small_stations(spark: SparkSession, data_dir: str, source: int = 70, max_docks: int = 15,
                          max_hops: int = 10) -> DataFrame:
    """All shortest trip paths from ``source`` to the nearest stations with fewer than ``max_docks`` docks."""
    stations = read_table(spark, data_dir, "dock_stations").distinct()
    ids = stations.select(F.col("station_id").alias("id")).distinct()
    targets = stations.where(F.col("dockcount") < max_docks).select(F.col("station_id").alias("id"))
    edges = station_links(spark, data_dir)
    if ids.where(F.col("id") == source).isEmpty():
        return spark.createDataFrame([], "target bigint, hops int, path array<bigint>")
    return graph.shortest_paths_to_targets(edges, source, targets, max_hops)


# ---- durations ----------------------------------------------------------------------------------

def trip_duration_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null duration numbered in ascending (duration, trip_id) order."""
    rows = _trips(spark, data_dir).where(F.col("duration").isNotNull()).select("trip_id", "duration")
    return ordering.with_global_position(rows, ["duration", "trip_id"]).select("pos", "trip_id", "duration")


def secondary_sort_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start year and month ('2014-3'), all durations as one ascending list."""
    t = (_trips(spark, data_dir).where(trip_time_valid("start_date") & F.col("duration").isNotNull())
         .select(F.to_timestamp_ntz("start_date", F.lit(TRIP_TIME_FORMAT)).alias("ts"), "duration"))
    keyed = t.select(year_month_key(F.year("ts"), F.month("ts")).alias("month_key"), "duration")
    return relational.secondary_sort(keyed, ["month_key"], "duration", "durations")


def prime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct duration: composite flag (0/1) and is_prime."""
    return prime_flag_rows(_trips(spark, data_dir), "duration")


# Expected results in DuckDB.
_EDGES_SQL = "SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst FROM trip_log"
_STATION_IDS_SQL = "SELECT DISTINCT station_id AS id FROM dock_stations"
_STATION_EDGES_SQL = f"""
SELECT src, dst FROM ({_EDGES_SQL}) e
WHERE src IN (SELECT id FROM ({_STATION_IDS_SQL})) AND dst IN (SELECT id FROM ({_STATION_IDS_SQL}))
"""
_TRIP_TIME_SQL = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"

TRIP_INGEST_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '{_TRIP_TIME_SQL}') THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END AS start_ts,
            CASE WHEN regexp_full_match(end_date, '{_TRIP_TIME_SQL}') THEN try_strptime(end_date, '%m/%d/%Y %H:%M') END AS end_ts
  FROM trip_log)
SELECT DISTINCT trip_id, duration, start_ts, start_station, start_terminal, end_ts, end_station, end_terminal,
       bike_no, subscriber_type, zip_code, source_file
FROM p WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND duration >= 0
  AND start_terminal IS NOT NULL AND end_terminal IS NOT NULL
"""

STATION_VERTICES_SQL = """
SELECT DISTINCT station_id AS id, name, CAST(lat AS VARCHAR) || ',' || CAST(long AS VARCHAR) AS lat_long,
       dockcount, landmark, installation FROM dock_stations
"""

TRIP_GRAPH_BUILD_SQL = """
SELECT DISTINCT start_terminal AS src, end_terminal AS dst, trip_id, start_date, start_station, end_date,
       end_station, bike_no, subscriber_type, zip_code FROM trip_log
"""

TOP_ROUTES_SQL = f"""
SELECT src, dst, count(*) AS n_trips, CAST(row_number() OVER (ORDER BY count(*) DESC, src, dst) AS INTEGER) AS rank
FROM ({_EDGES_SQL}) GROUP BY src, dst ORDER BY n_trips DESC, src, dst LIMIT 10
"""

STATION_IN_DEGREES_SQL = f"SELECT dst AS id, count(*) AS in_degree FROM ({_EDGES_SQL}) GROUP BY 1"

STATION_OUT_DEGREES_SQL = f"""
SELECT o.id, o.out_degree, s.name, s.landmark
FROM (SELECT src AS id, count(*) AS out_degree FROM ({_EDGES_SQL}) GROUP BY 1) o
LEFT JOIN (SELECT DISTINCT station_id, name, landmark FROM dock_stations) s ON s.station_id = o.id
"""

STATION_DEGREES_SQL = f"""
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM ({_EDGES_SQL}) UNION ALL SELECT dst FROM ({_EDGES_SQL}))
GROUP BY 1
"""

SINK_STATION_RATIO_SQL = f"""
WITH i AS (SELECT dst AS id, count(*) AS in_degree FROM ({_EDGES_SQL}) GROUP BY 1),
     o AS (SELECT src AS id, count(*) AS out_degree FROM ({_EDGES_SQL}) GROUP BY 1),
     r AS (SELECT id, in_degree, out_degree, in_degree / out_degree AS degree_ratio FROM i JOIN o USING (id))
SELECT id, in_degree, out_degree, degree_ratio,
       CAST(row_number() OVER (ORDER BY degree_ratio DESC, id) AS INTEGER) AS rank
FROM r ORDER BY degree_ratio DESC, id LIMIT 10
"""

THREE_CYCLE_MOTIFS_SQL = f"""
WITH w AS (SELECT src, dst, count(*) AS w FROM ({_STATION_EDGES_SQL}) GROUP BY 1, 2)
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, ab.w * bc.w * ca.w AS matches
FROM w ab JOIN w bc ON bc.src = ab.dst JOIN w ca ON ca.src = bc.dst AND ca.dst = ab.src
"""

STATION_TRIANGLE_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({_STATION_EDGES_SQL}) WHERE src <> dst),
t AS (SELECT x.a AS v1, x.b AS v2, y.b AS v3 FROM u x JOIN u y ON y.a = x.a AND y.b > x.b
      JOIN u z ON z.a = x.b AND z.b = y.b),
c AS (SELECT v, count(*) AS n FROM (SELECT v1 AS v FROM t UNION ALL SELECT v2 FROM t UNION ALL SELECT v3 FROM t) GROUP BY v)
SELECT s.id, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles FROM ({_STATION_IDS_SQL}) s LEFT JOIN c ON c.v = s.id
"""

LANDMARK_SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_STATION_EDGES_SQL})),
marks AS (SELECT id FROM ({_STATION_IDS_SQL}) WHERE id = 70 OR id = (SELECT min(id) FROM ({_STATION_IDS_SQL}))),
walk(id, landmark, hops) AS (
  SELECT id, id, 0 FROM marks
  UNION
  SELECT e.src, w.landmark, w.hops + 1 FROM walk w JOIN e ON e.dst = w.id WHERE w.hops < 400
)
SELECT id, landmark, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1, 2
"""

STATION_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_STATION_EDGES_SQL})),
seeds AS (SELECT id FROM ({_STATION_IDS_SQL}) ORDER BY id LIMIT 6),
reach(source, id) AS (
  SELECT id, id FROM seeds
  UNION
  SELECT r.source, e.dst FROM reach r JOIN e ON e.src = r.id
)
SELECT source, id FROM reach
"""

PAGERANK_EDGE_WEIGHTS_SQL = f"""
WITH w AS (SELECT src, dst, count(*) AS n_edges FROM ({_STATION_EDGES_SQL}) GROUP BY 1, 2),
o AS (SELECT src, sum(n_edges) AS d FROM w GROUP BY 1)
SELECT src, dst, n_edges, 1.0 / d AS weight FROM w JOIN o USING (src)
"""

TRIP_DURATION_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY duration, trip_id) AS pos, trip_id, duration FROM trip_log WHERE duration IS NOT NULL
"""

SECONDARY_SORT_DURATIONS_SQL = f"""
SELECT CAST(year(ts) AS VARCHAR) || '-' || CAST(month(ts) AS VARCHAR) AS month_key, list_sort(list(duration)) AS durations
FROM (SELECT CASE WHEN regexp_full_match(start_date, '{_TRIP_TIME_SQL}') THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END AS ts,
             duration FROM trip_log)
WHERE ts IS NOT NULL AND duration IS NOT NULL GROUP BY 1
"""

PRIME_FLAGS_SQL = """
WITH v AS (SELECT DISTINCT duration AS n FROM trip_log WHERE duration IS NOT NULL)
SELECT n, CAST(CASE WHEN n >= 4 AND EXISTS (
             SELECT 1 FROM range(2, CAST(floor(sqrt(n)) AS BIGINT) + 1) r(d) WHERE n % d = 0) THEN 1 ELSE 0 END AS INTEGER)
          AS composite,
       n >= 2 AND NOT (n >= 4 AND EXISTS (SELECT 1 FROM range(2, CAST(floor(sqrt(n)) AS BIGINT) + 1) r(d) WHERE n % d = 0))
          AS is_prime
FROM v
"""


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows that fail validation, with trip id, source file and reason."""
    return validate_trips(_trips(spark, data_dir))[1]

STATION_IN_OUT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM trip_log),
i AS (SELECT end_terminal AS id, count(*) AS n FROM e GROUP BY 1),
o AS (SELECT start_terminal AS id, count(*) AS n FROM e GROUP BY 1),
s AS (SELECT DISTINCT station_id AS id, name, lat, long, dockcount, landmark, installation FROM dock_stations),
v AS (SELECT id FROM i UNION SELECT id FROM o UNION SELECT id FROM s)
SELECT id, name, lat, long, dockcount, landmark, installation, coalesce(i.n, 0) AS in_degree,
       coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
FROM v LEFT JOIN s USING (id) LEFT JOIN i USING (id) LEFT JOIN o USING (id)
"""

BIKE_RELOCATION_FLOWS_SQL = f"""
WITH t AS ({TRIP_INGEST_SQL}),
m AS (SELECT lag(end_terminal) OVER (PARTITION BY bike_no ORDER BY start_ts, trip_id) AS from_id, start_terminal AS to_id
      FROM t)
SELECT from_id, to_id, count(*) AS n_moves FROM m WHERE from_id <> to_id GROUP BY ALL
"""
