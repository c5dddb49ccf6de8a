"""Command-line runner: ``python -m tessera JOB DATA_FOLDER [--out PATH] [--show N]``.

Runs one named job from :mod:`tessera.plans` over the Parquet tables of a
data folder, then shows the first rows or writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import census, corpus, friends, fuel, matrix, movies, reviews, survey, trips, vehicles

MODULES = [friends, corpus, fuel, survey, trips, reviews, matrix, movies, census, vehicles]


def jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if ([p.name for p in required] == ["spark", "data_dir"]
                    and str(sig.return_annotation) == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (replacing earlier output)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName(f"tessera-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
