"""CLI for generating source data, running pipeline layers and jobs, and viewing the dashboard."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.times import utc_now
from tallylake.jobs.catalog import discover_jobs
from tallylake.plans.bronze import run_bronze
from tallylake.plans.folders import ingest_folder
from tallylake.plans.gold import export_gold, build_gold_manifest, run_gold
from tallylake.plans.maintenance import maintain
from tallylake.plans.publish import APPEND, REPLACE, publish
from tallylake.plans.refresh import rebuild_from_uploads, refresh
from tallylake.plans.serving import ENDPOINTS, serve_envelopes
from tallylake.plans.silver import export_silver, run_silver
from tallylake.reports.dashboard import build_dashboard
from tallylake.schemas import FEED_COLUMNS, GOLD_TABLES, SEQ, SILVER_SCHEMAS
from tallylake.session import build_session
from tallylake.sources.csv_files import scan_csv
from tallylake.sources.lake import BRONZE, Lake, read_tables
from tallylake.sources.synthetic import generate_sources
from tallylake.sources.uploads import read_uploads

# Job parameters exposed by the `run` command, mapped to their argparse settings.
_JOB_OPTIONS = {
    "cut_off": {"type": date.fromisoformat},
    "fitted_at": {"type": date.fromisoformat},
    "first_load_until": {"type": datetime.fromisoformat},
    "batch_starts": {"type": date.fromisoformat, "nargs": "+"},
    "months": {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    for title, result_df in _run_command(build_session(args.master), args).items():
        print(title)
        result_df.show(args.rows, truncate=60)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Run a command and return the DataFrames to display, keyed by title."""
    if args.command == "generate":
        size_args = args.clients, args.average
        generate_sources(
            spark, args.source, *size_args, args.as_of or utc_now(), args.seed
        )
        return {}
    if args.command == "run":
        return _run_job(spark, args)

    lake = Lake.open(spark, args.lake)
    match args.command:
        case "bronze":
            print("Ingested", ", ".join(run_bronze(args.source, lake)))
            return {}
        case "silver":
            return {"audit": run_silver(lake, args.tables or _list_record_tables(lake))}
        case "ingest":
            return {"files": ingest_folder(read_uploads(spark, args.source), lake)}
        case "gold":
            tables = [
                (
                    scan_csv(spark, f"{args.from_csv}/{name}", schema)
                    if args.from_csv
                    else name
                )
                for name, schema in SILVER_SCHEMAS.items()
            ]
            return {"gold": run_gold(lake, *tables, args.fact_by_day)}
        case "export-silver":
            return export_silver(lake, args.target, args.tables)
        case "maintain":
            print("Unused, and free to remove:", *maintain(lake, args.tables), sep="\n")
            return {}
        case "export-csv":
            return {"exports": export_gold(lake)}
        case "publish":
            return {"collections": publish(lake, args.tables, keyless=args.keyless)}
        case "export-json":
            return {"exports": serve_envelopes(lake, args.endpoints)}
        case "dashboard":
            return build_dashboard(
                lake, args.start, args.end, args.countries, args.products
            )
        case "refresh":
            refresh_args = args.run_id, args.keyless, args.fact_by_day
            refresh(args.source, lake, utc_now(), *refresh_args)
        case "rebuild":
            rebuild_from_uploads(read_uploads(spark, args.source), lake)
    return {"gold": build_gold_manifest(lake)}


def _list_record_tables(lake: Lake) -> list[str]:
    return [name for name, df in read_tables(lake, BRONZE).items() if SEQ in df.columns]


def _run_job(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    job, now = discover_jobs()[args.job], utc_now()
    context_kwargs = {
        "lake_root": args.lake,
        "written_at": now,
        "api_time": now,
        "now": now,
    }
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name))
    }
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{args.job} has no option {', '.join(sorted(unsupported))}")
    job_kwargs |= {
        name: value for name, value in context_kwargs.items() if name in job_params
    }
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
        return {}
    return {args.job: result_df}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        return subparser

    generate_cmd = add_command("generate", "write invented CSV sources", "source")
    generate_cmd.add_argument("--clients", type=int, default=1500)
    generate_cmd.add_argument(
        "--average", type=int, default=15, help="purchases per customer"
    )
    generate_cmd.add_argument("--as-of", type=datetime.fromisoformat)
    generate_cmd.add_argument("--seed", type=int, default=42)

    add_command("bronze", "ingest the CSV sources", "source", "lake")
    silver_cmd = add_command("silver", "clean and audit the bronze tables", "lake")
    silver_cmd.add_argument("--tables", nargs="+", help="default: all")
    add_command(
        "ingest", "take CSV files of any kind and layout to silver", "source", "lake"
    )
    gold_cmd = add_command("gold", "build the star schema", "lake")
    gold_cmd.add_argument("--from-csv", help="a folder of silver exports to build from")
    publish_cmd = add_command("publish", "publish gold to the serving layer", "lake")
    publish_cmd.add_argument("--tables", nargs="+", default=GOLD_TABLES)
    refresh_cmd = add_command(
        "refresh", "run bronze, silver, gold and publish", "source", "lake"
    )
    refresh_cmd.add_argument(
        "--run-id", help="repeat the id of a stopped run to resume it"
    )
    for cmd in (publish_cmd, refresh_cmd):
        cmd.add_argument("--keyless", choices=(REPLACE, APPEND), default=REPLACE)
    for build_cmd in (gold_cmd, refresh_cmd):
        build_cmd.add_argument(
            "--fact-by-day", action="store_true", help="partition the fact by day"
        )
    add_command(
        "rebuild", "build up to gold from CSV files of varying layout", "source", "lake"
    )

    maintain_cmd = add_command(
        "maintain", "compact tables, and list what they no longer use", "lake"
    )
    maintain_cmd.add_argument("tables", nargs="+", metavar="layer/name")

    export_silver_cmd = add_command(
        "export-silver", "export silver tables as CSV", "lake", "target"
    )
    export_silver_cmd.add_argument("--tables", nargs="+", default=list(FEED_COLUMNS))
    add_command("export-csv", "export the gold tables as CSV", "lake")
    export_json_cmd = add_command(
        "export-json", "export endpoints as JSON envelopes", "lake"
    )
    export_json_cmd.add_argument(
        "--endpoints", nargs="+", choices=ENDPOINTS, default=list(ENDPOINTS)
    )
    dashboard_cmd = add_command("dashboard", "show the dashboard's panels", "lake")
    for date_flag in ("--start", "--end"):
        dashboard_cmd.add_argument(date_flag, type=date.fromisoformat)
    for filter_flag in ("--countries", "--products"):
        dashboard_cmd.add_argument(
            filter_flag, nargs="*", help="default: the first five; empty: all"
        )

    add_command("jobs", "list the ready-made jobs")
    run_cmd = add_command("run", "run a ready-made job on a folder of input tables")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument("--lake", help="where the job stores its tables")
    run_cmd.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    for name, arg_spec in _JOB_OPTIONS.items():
        run_cmd.add_argument(
            f"--{name.replace('_', '-')}", help="for the jobs that take it", **arg_spec
        )
    return parser
