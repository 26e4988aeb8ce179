"""Run one named job from the command line.

    spark-submit --py-files starloom.zip starloom/__main__.py JOB DATA_DIR [--out PATH]
    python -m starloom JOB DATA_DIR --master local[8] [--show N]

With ``--out`` the result is written there as Parquet (the path must not
exist yet); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from starloom.jobs import JOBS
from starloom.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None, help="write the result to this new path as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"starloom-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
