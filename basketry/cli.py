"""Command-line interface to list or run jobs, refresh delivered files and summarise reports."""

import argparse
import sys
from collections.abc import Sequence

from basketry import files, plans
from basketry.defaults import BASE_YEAR, YEARS
from basketry.operators.report_views import summarise_report_files
from basketry.plans.refresh import RefreshPipeline, RefreshSettings
from basketry.plans.release import release
from basketry.session import build_session
from basketry.sources.store import TableStore


def _parse_year_range(text: str) -> tuple[int, ...]:
    first_year, last_year = map(int, text.split("-"))
    return tuple(range(first_year, last_year + 1))


def _list_jobs(arguments: argparse.Namespace) -> None:
    for module_name in plans.JOB_MODULES:
        print(module_name)
        for name, job in plans.get_module_jobs(module_name).items():
            print(f"  {name:28}{job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job = plans.get_all_jobs()[arguments.job]
    output_dir = arguments.output_dir
    if output_dir and files.exists(spark, output_dir) and not arguments.overwrite:
        raise FileExistsError(f"{output_dir} exists; set overwrite to write into it")
    options = {"output_dir": output_dir} if plans.writes_output(job) else {}
    result_df = job(spark, arguments.data_dir, **options)
    if output_dir:
        result_df = TableStore(spark, output_dir).replace("result", result_df)
    result_df.show()


def _run_refresh(arguments: argparse.Namespace) -> None:
    settings = RefreshSettings(
        input_location=arguments.input,
        namespace=arguments.namespace,
        output_dir=arguments.output_dir,
        years=arguments.years,
        base_year=arguments.base_year,
        input_format=arguments.input_format,
        clean_prices=arguments.clean_prices,
        overwrite=arguments.overwrite,
    )
    pipeline = RefreshPipeline(build_session(arguments.master), settings)
    print("Steps run:", ", ".join(pipeline.run()))
    print("Exports:", pipeline.exports.location)
    print("Refused deliveries:")
    pipeline.tables.read("refused").groupBy("reason").count().orderBy("reason").show(
        truncate=False
    )
    if arguments.release:
        store = TableStore(pipeline.spark, f"{settings.output_dir}/release")
        release(pipeline, store).groupBy("status").count().orderBy("status").show()
        print("Site folder:", store.path("site"))


def _summarise_reports(arguments: argparse.Namespace) -> None:
    summary_df = summarise_report_files(
        build_session(arguments.master), arguments.location
    )
    summary_df.orderBy("file_path").show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketry", description="Price indices on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    common.add_argument(
        "--overwrite", action="store_true", help="write into a used folder"
    )

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[common], help="run one job on a folder of tables"
    )
    run.add_argument("job", choices=plans.get_all_jobs(), metavar="JOB")
    run.add_argument(
        "data_dir", help="folder that holds the input tables as NAME.parquet"
    )
    run.add_argument(
        "--output-dir", help="where to store the result and the job's own tables"
    )
    run.set_defaults(command=_run_job)

    refresh = commands.add_parser(
        "refresh", parents=[common], help="refresh delivered CSV files"
    )
    refresh.add_argument(
        "input", help="folder of ID/basket.csv and ID/official.csv files"
    )
    refresh.add_argument("output_dir", help="where the tables and CSV exports go")
    refresh.add_argument(
        "--namespace", required=True, help="catalog namespace for the tables"
    )
    refresh.add_argument(
        "--years", type=_parse_year_range, default=YEARS, metavar="FIRST-LAST"
    )
    refresh.add_argument("--base-year", type=int, default=BASE_YEAR)
    refresh.add_argument(
        "--input-format",
        choices=["files", "lines"],
        default="files",
        help="'lines' reads a Parquet table with one row per CSV line",
    )
    refresh.add_argument(
        "--clean-prices",
        action="store_true",
        help="strip currency symbols before loading",
    )
    refresh.add_argument(
        "--release",
        action="store_true",
        help="copy results that pass the checks to a site folder",
    )
    refresh.set_defaults(command=_run_refresh)

    reports = commands.add_parser(
        "reports", help="summarise published comparison files"
    )
    reports.add_argument("location", help="a CSV file, or a folder of them")
    reports.add_argument("--master", help="Spark master, unless spark-submit names one")
    reports.add_argument("--rows", type=int, default=20, help="how many files to show")
    reports.set_defaults(command=_summarise_reports)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"basketry: {error}", file=sys.stderr)
        return 1
    return 0
