"""Command line: run one job against a persistent store.

    python -m valora <job> --input <folder of line tables> --store <store folder>
                     [--run-date YYYY-MM-DD]

Jobs: ingest-quotes, ingest-contracts, ingest-sheets, build-curves, reconcile,
project-cashflows, run-all.  ``--input`` holds ``quote_lines.parquet`` etc.; the store
folder must be shared by all executors on a cluster.  The curve store starts
from the input folder's ``curve_headers``/``curve_points`` when it is empty, and
from nothing when there are none.  ``run-all`` takes in all feeds and runs every job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from valora.operators import contracts as C
from valora.operators import quotes as Q
from valora.plans.cashflows import replace_cashflows
from valora.plans.contracts import ingest_contract_lines
from valora.plans.curves import build_pending
from valora.plans.desk import run_round
from valora.plans.published import ingest_sheet_lines
from valora.plans.quotes import ingest_quote_lines
from valora.plans.reconcile import reconcile_store
from valora.session import build_session
from valora.sources.tables import Inputs
from valora.store import TableStore

JOBS = ["ingest-quotes", "ingest-contracts", "ingest-sheets", "build-curves", "reconcile", "project-cashflows",
        "run-all"]


def run(job: str, input_dir: str, store_dir: str, run_date: str | None = None) -> int:
    spark = build_session(app_name=f"valora-{job}")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", f"{store_dir.rstrip('/')}/_checkpoints")
    inp = Inputs(spark, input_dir)
    store = TableStore(spark, store_dir)
    day = F.lit(run_date).cast("date") if run_date else F.current_date()
    if job == "ingest-quotes":
        out = ingest_quote_lines(inp.quote_lines, store)
    elif job == "ingest-contracts":
        out = ingest_contract_lines(inp.contract_lines, store)
    elif job == "ingest-sheets":
        out = ingest_sheet_lines(inp.sheet_lines, store, inp.stored("curve_headers"), inp.stored("curve_points"), day)
    elif job == "build-curves":
        keyed = store.read("quotes")
        keyed = Q.keyed_quotes(inp.quote_lines) if keyed is None else keyed
        out = build_pending(keyed, inp.curve_settings, store, inp.stored("curve_headers"), inp.stored("curve_points"), day)
    elif job == "reconcile":
        out = reconcile_store(store, inp.stored("curve_headers"), inp.stored("curve_points"), inp.curve_settings)
    elif job == "project-cashflows":
        keyed = store.read("contracts")
        keyed = C.keyed_contracts(inp.contract_lines) if keyed is None else keyed.select(*C.COLUMNS)
        out = replace_cashflows(keyed, inp.mortality_bases, store)
    elif job == "run-all":
        out = run_round(store, inp.quote_lines, inp.sheet_lines, inp.contract_lines, inp.curve_settings,
                        inp.mortality_bases)
    else:
        raise SystemExit(f"unknown job {job}; one of {', '.join(JOBS)}")
    return out.count()


def main() -> None:
    parser = argparse.ArgumentParser(prog="valora", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder with the input line tables")
    parser.add_argument("--store", required=True, help="store folder (shared by all executors)")
    parser.add_argument("--run-date", help="date written as last_updated (default: today)")
    args = parser.parse_args()
    print(f"{args.job}: {run(args.job, args.input, args.store, args.run_date)} rows")


if __name__ == "__main__":
    main()
