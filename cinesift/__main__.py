"""Command line: run one job over a folder of tables and print or store its result.

    python -m cinesift <job> <data_dir> [--show N] [--out PATH]
    python -m cinesift movie_etl_run <data_dir> --jdbc-url URL --jdbc-user USER --jdbc-password-env VAR

(or ``spark-submit cinesift/__main__.py ...`` on a cluster).

``--jdbc-*`` send the movies and ratings tables of ``movie_etl_run`` to a
database (the password is read from the named environment variable).
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from cinesift.plans import catalog, estimates, link_repair, links, movies, rating_profiles, ratings, refresh, run, similar, wiki
from cinesift.sources.readers import FORMAT_CONF
from cinesift.sources.sinks import Target


def jobs() -> dict:
    found = {}
    for module in (catalog, estimates, link_repair, links, movies, rating_profiles, ratings, refresh, similar, wiki, run):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="cinesift", description="Run one cinesift job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding wiki_records, movie_catalog and ratings")
    parser.add_argument("--input", choices=["parquet", "original"], default="parquet",
                        help="read Parquet tables, or the original wiki_records.json, movie_catalog.csv and ratings.csv")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cinesift {args.job}").getOrCreate()
    spark.conf.set(FORMAT_CONF, args.input)
    fn = known[args.job]
    if args.job == "movie_etl_run" and args.jdbc_url:
        props = {}
        if args.jdbc_user:
            props["user"] = args.jdbc_user
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        result = fn(spark, args.data_dir, Target.jdbc(args.jdbc_url, "movies", props),
                    Target.jdbc(args.jdbc_url, "ratings", props))
    else:
        result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
