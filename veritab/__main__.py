"""Run one named job over a data folder and store or show its result.

    python -m veritab list
    python -m veritab <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed.  The session's
``spark.checkpoint.dir`` (or ``--work PATH``) names the folder for tables,
CSV folders and checkpoints that jobs write.
"""

from __future__ import annotations

import argparse

from veritab.plans.catalog import all_jobs
from veritab.session import build_session


def main(argv=None) -> None:
    jobs = all_jobs()
    p = argparse.ArgumentParser(prog="veritab")
    p.add_argument("job", help="job name, or 'list'")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default="local[*]")
    p.add_argument("--work")
    a = p.parse_args(argv)
    if a.job == "list":
        print("\n".join(jobs))
        return
    if a.job not in jobs or not a.data_dir:
        p.error(f"unknown job or missing data_dir; jobs: {', '.join(jobs)}")
    spark = build_session(a.master, work_dir=a.work)
    df = jobs[a.job](spark, a.data_dir)
    if a.out:
        w = df.write  # refuses to replace an existing path
        (w.option("header", "true").csv(a.out) if a.format == "csv" else w.parquet(a.out))
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
