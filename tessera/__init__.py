"""tessera: batch, graph, search, ML and streaming analytics written as Spark jobs.

Every operator takes DataFrames (and plain parameters) and returns a lazy
DataFrame, so Catalyst plans the whole job: filters reach the Parquet scan,
aggregations combine map-side, and joins are chosen by size at run time.
"""

__version__ = "0.1.0"
