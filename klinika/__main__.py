"""Run one job from the command line.

    python -m klinika <job> <data_dir> [--out PATH] [--format parquet|json|csv] [--show N]

``<job>`` is any function of :mod:`klinika.jobs` taking (spark, data_dir),
for example ``build_mart``, ``daily_refresh`` or ``visits_per_clinic_day``.
With ``--out`` the result is written to that new folder (an existing one is
never overwritten); otherwise its first rows are printed. Use ``spark-submit -m``-style
launchers or ``PYSPARK_SUBMIT_ARGS`` for cluster settings; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from klinika import jobs
from klinika.session import RECOMMENDED_CONF


def available_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p.name for p in params if p.default is inspect.Parameter.empty]
        if required == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m klinika", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"klinika-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
