"""Command-line entry point for the batch jobs that write their results.

    python -m mercato <job> --input <folder or file> --output <location> [options]

Submit the same module with ``spark-submit`` on a cluster; the session then
takes its master and resources from the launcher.
"""

from __future__ import annotations

import argparse
import json
import os

from mercato.session import build_session


def _jobs():
    from mercato.plans import jobs, movies, postings, purchases, text

    return {
        "purchases-ingest": lambda s, a: purchases.run_ingest(s, a.input, a.output),
        "purchase-count-by-country": lambda s, a: purchases.run_count_by_country(s, a.input, a.output),
        "purchase-count-by-city-payment": lambda s, a: purchases.run_count_by_city_payment(s, a.input, a.output),
        "purchase-top-payment-by-city": lambda s, a: purchases.run_top_payment_by_city(
            s, a.input, a.output, a.work).count(),
        "purchase-cities-above-mean": lambda s, a: purchases.run_cities_above_mean(s, a.input, a.output),
        "movies-ingest": lambda s, a: movies.run_ingest(s, a.input, a.output),
        "jobs-features": lambda s, a: jobs.run_features(s, a.input, a.output),
        "postings-enrich": lambda s, a: postings.run_enrich(
            s, a.input, a.output, a.jdbc_url, a.jdbc_table, os.environ.get(a.jdbc_user_env or "", None),
            os.environ.get(a.jdbc_password_env or "", None)),
        "postings-load": lambda s, a: postings.load_jobs(
            s, a.input, a.jdbc_url, a.jdbc_table, os.environ.get(a.jdbc_user_env or "", None),
            os.environ.get(a.jdbc_password_env or "", None), a.output).count(),
        "purchases-history": lambda s, a: purchases.history(s, a.input, a.output, a.batch_id).count(),
        "text-search-index": lambda s, a: text.search_index(s, a.input, a.output).count(),
        "postings-upsert-csv": lambda s, a: postings.run_upsert_csv(s, a.input, a.output, a.batch_id).count(),
        "text-word-count": lambda s, a: text.run_word_count(s, a.input, a.output),
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="mercato", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--input", required=True, help="input data folder (or file for ingest jobs)")
    parser.add_argument("--output", required=True, help="output location")
    parser.add_argument("--work", default=None, help="folder for intermediate hand-over files")
    parser.add_argument("--batch-id", type=int, default=None, help="delivery batch id for merges; made from the rows if not given")
    parser.add_argument("--jdbc-url", default=None, help="database URL for postings-enrich and postings-load")
    parser.add_argument("--jdbc-table", default="job_tags")
    parser.add_argument("--jdbc-user-env", default=None, help="environment variable holding the user")
    parser.add_argument("--jdbc-password-env", default=None, help="environment variable holding the password")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"mercato-{args.job}")
    result = jobs[args.job](spark, args)
    print(json.dumps({"job": args.job, "output": args.output, "result": result}, default=str))
    spark.stop()


if __name__ == "__main__":
    main()
