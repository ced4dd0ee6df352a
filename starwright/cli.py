"""Command-line interface: inspect CSV files, build, query or maintain the star schema, or run a job or stream."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starwright.functions.code_pages import UTF_8
from starwright.operators.consensus import Consensus
from starwright.operators.dependencies import discover_dependencies
from starwright.operators.growing_star import GrowingStar
from starwright.operators.inclusions import discover_inclusions
from starwright.operators.integrity import check_integrity
from starwright.operators.mart import open_mart
from starwright.operators.profiling import profile
from starwright.operators.publishing import PublishedStar
from starwright.operators.star_changes import (
    PublishCheck,
    MaxFactLossCheck,
    compare_stars,
    has_sound_keys,
)
from starwright.plans import (
    audits,
    cleaning,
    comparisons,
    constraints,
    deliveries,
    estimates,
    figures,
    history,
    increments,
    orders,
    profiles,
    reports,
    staging,
    star,
    storage,
    stored,
    translation,
)
from starwright.plans.inputs import (
    read_header_dictionary,
    read_input,
    read_value_dictionary,
)
from starwright.session import get_cluster_session
from starwright.sources.csv_files import malformed_records, read_csv
from starwright.sources.files import join_path
from starwright.sources.tables import write_table
from starwright.streaming import batches, monitors
from starwright.streaming.runner import Feed

RESULTS = "results"
MAX_DISPLAY_ROWS = 50

# A record's position in an export can change even when its batch has not.
_POSITIONAL_COLUMNS = ("record_id",)

_JOB_MODULES = (
    audits,
    cleaning,
    comparisons,
    constraints,
    deliveries,
    estimates,
    figures,
    history,
    increments,
    orders,
    profiles,
    reports,
    staging,
    star,
    storage,
    stored,
    translation,
)

# Maps each stream name to a function that starts it from the session, stream config and input directory.
_STREAMS = {
    "csv": lambda spark, config, data_dir: batches.ingest_csv(
        spark, config, read_header_dictionary(spark, data_dir)
    ),
    "staging": lambda spark, config, data_dir: batches.stage_batches(
        spark, config, read_value_dictionary(spark, data_dir)
    ),
    "facts": lambda spark, config, data_dir: batches.load_facts(
        spark,
        config,
        read_input(spark, data_dir, "country_stats"),
        read_value_dictionary(spark, data_dir),
    ),
    "totals": lambda spark, config, data_dir: monitors.track_dashboard_totals(
        spark, config, read_value_dictionary(spark, data_dir)
    ),
    "quality": lambda spark, config, data_dir: monitors.track_daily_quality(
        spark, config, read_value_dictionary(spark, data_dir)
    ),
    "countries": lambda spark, config, data_dir: monitors.track_country_latest(
        spark, config
    ),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs registered in each ``starwright.plans`` module's ``JOBS``, keyed by name."""
    return {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line, or in ``argv``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(get_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _read_csv_table(arguments: argparse.Namespace, path: str) -> DataFrame:
    return read_csv(
        get_cluster_session(),
        path,
        multi_line=arguments.multi_line,
        encoding=arguments.encoding,
    )


def _profile(arguments: argparse.Namespace) -> None:
    df = _read_csv_table(arguments, arguments.csv)
    _show_or_write(profile(df), "profile", arguments.output)


def _dependencies(arguments: argparse.Namespace) -> None:
    df = _read_csv_table(arguments, arguments.csv)
    _show_or_write(
        discover_dependencies(df, arguments.allow), "dependencies", arguments.output
    )


def _exceptions(arguments: argparse.Namespace) -> None:
    df = _read_csv_table(arguments, arguments.csv)
    group_modes = Consensus.of(df, arguments.determinant, arguments.dependents)
    if arguments.mend:
        _show_or_write(group_modes.mended(), "mended", arguments.output)
    else:
        _show_or_write(
            group_modes.exceptions(arguments.keep), "exceptions", arguments.output
        )


def _references(arguments: argparse.Namespace) -> None:
    tables = {path: _read_csv_table(arguments, path) for path in arguments.csv}
    _show_or_write(
        discover_inclusions(tables, arguments.allow), "references", arguments.output
    )


def _audit(arguments: argparse.Namespace) -> None:
    malformed_df = malformed_records(
        get_cluster_session(), arguments.csv, multi_line=arguments.multi_line
    )
    _show_or_write(malformed_df, deliveries.MALFORMED_RECORDS, arguments.output)


def _build(arguments: argparse.Namespace) -> None:
    spark = get_cluster_session()
    deliveries.build_star_from_csv(
        spark,
        arguments.batches,
        arguments.countries,
        arguments.output,
        read_header_dictionary(spark, arguments.data),
        read_value_dictionary(spark, arguments.data),
        strict=True,
        multi_line=arguments.multi_line,
        publish=not arguments.in_place,
        gates=_build_quality_gates(arguments),
    )


def _build_from_export(arguments: argparse.Namespace) -> None:
    spark = get_cluster_session()
    countries_df = read_input(spark, arguments.data, "country_stats")
    value_dictionary = read_value_dictionary(spark, arguments.data)
    options = {
        "set_aside": arguments.set_aside or arguments.recover,
        "recover": arguments.recover,
        "encoding": arguments.encoding,
        "publish": not arguments.in_place,
        "gates": _build_quality_gates(arguments),
    }
    deliveries.build_star_from_export(
        spark,
        arguments.export,
        countries_df,
        value_dictionary,
        arguments.output,
        **options,
    )


def _build_quality_gates(arguments: argparse.Namespace) -> list[PublishCheck]:
    gates: list[PublishCheck] = [has_sound_keys] if arguments.sound_keys else []
    if arguments.most_lost is not None:
        gates.append(
            MaxFactLossCheck(
                arguments.most_lost, per=["academic_year"], ignore=_POSITIONAL_COLUMNS
            )
        )
    if gates and arguments.in_place:
        raise SystemExit(
            "--most-lost and --sound-keys cannot hold back a build --in-place"
        )
    return gates


def _report(arguments: argparse.Namespace) -> None:
    report_df = stored.build_star_report(
        star.open_scholarship_star(get_cluster_session(), arguments.star)
    )
    _show_or_write(report_df, "report", arguments.output)


def _editions(arguments: argparse.Namespace) -> None:
    published_star = PublishedStar(
        get_cluster_session(), star.SCHOLARSHIP_STAR, arguments.star
    )
    if arguments.restore is not None:
        published_star.restore(arguments.restore)
    if arguments.compare:
        for diff in compare_stars(
            *map(published_star.open, arguments.compare), _POSITIONAL_COLUMNS
        ).collect():
            print(
                f"{diff.table_name}: {diff.kept} kept, {diff.removed} removed, {diff.added} added"
            )
    elif arguments.expired is None:
        for version in published_star.editions().collect():
            print(
                f"{version.edition} {version.published_at} {version.folder} {version.rows}"
            )
    else:
        print(*published_star.expired_folders(arguments.expired), sep="\n")


def _compact(arguments: argparse.Namespace) -> None:
    GrowingStar(get_cluster_session(), star.SCHOLARSHIP_STAR, arguments.star).compact()


def _mart_report(arguments: argparse.Namespace) -> None:
    summary_df = stored.specialization_summary(
        open_mart(get_cluster_session(), arguments.mart)
    )
    _show_or_write(summary_df, "specialization_summary", arguments.output)


def _run(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    cli_options = {"star_root": arguments.star, "year": arguments.year}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(options.keys() - job_params.keys()):
        raise SystemExit(f"{arguments.job} takes no {' or '.join(unsupported)}")
    if arguments.data is None and (
        arguments.star is None or job in stored.RELOADING_JOBS
    ):
        raise SystemExit(f"{arguments.job} needs --data")
    if "output_root" in job_params:
        options["output_root"] = arguments.output
    _show_or_write(
        job(get_cluster_session(), arguments.data, **options),
        arguments.job,
        arguments.output,
    )


def _stream(arguments: argparse.Namespace) -> None:
    config = Feed(
        arguments.inbox, arguments.output, arguments.interval, arguments.max_files
    )
    _STREAMS[arguments.stream](
        get_cluster_session(), config, arguments.data
    ).awaitTermination()


def _sql(arguments: argparse.Namespace) -> None:
    star.open_scholarship_star(get_cluster_session(), arguments.star).create_views()
    _show_or_write(
        get_cluster_session().sql(arguments.query), "query", arguments.output
    )


def _check(arguments: argparse.Namespace) -> None:
    checks = check_integrity(
        star.open_scholarship_star(get_cluster_session(), arguments.star)
    ).collect()
    for check in checks:
        print(f"{check.table_name}: {check.faults} {check.check_name}")
    if not all(check.passed for check in checks):
        raise SystemExit(1)


def _show_or_write(df: DataFrame, name: str, output_root: str | None) -> None:
    if output_root is None:
        df.show(MAX_DISPLAY_ROWS, truncate=40)
    else:
        write_table(df, join_path(output_root, RESULTS), name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    data_help = "folder of the input tables"
    result_help = (
        f"store the result under OUTPUT/{RESULTS} instead of showing its first rows"
    )
    in_place_help = "overwrite plain table folders, locking readers out, instead of publishing an edition"

    subparsers.add_parser("jobs", help="list the batch jobs").set_defaults(
        command=_list_jobs
    )

    profile_cmd = subparsers.add_parser(
        "profile", help="profile the columns of any CSV table"
    )
    profile_cmd.add_argument(
        "csv", help="CSV file, or a folder of files with the same header"
    )
    profile_cmd.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )
    profile_cmd.add_argument("--output", help=result_help)
    profile_cmd.set_defaults(command=_profile)

    dependencies_cmd = subparsers.add_parser(
        "dependencies", help="find the keys and dependencies of any CSV table"
    )
    dependencies_cmd.add_argument(
        "csv", help="CSV file, or a folder of files with the same header"
    )
    dependencies_cmd.add_argument(
        "--allow",
        type=int,
        nargs="+",
        default=[0],
        help="percentages of violating rows",
    )
    dependencies_cmd.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )
    dependencies_cmd.add_argument("--output", help=result_help)
    dependencies_cmd.set_defaults(command=_dependencies)

    exceptions_cmd = subparsers.add_parser(
        "exceptions", help="list or mend the CSV cells that break a dependency"
    )
    exceptions_cmd.add_argument(
        "csv", help="CSV file, or a folder of files with the same header"
    )
    exceptions_cmd.add_argument(
        "--determinant", nargs="+", required=True, help="columns that form the groups"
    )
    exceptions_cmd.add_argument(
        "--dependents",
        nargs="+",
        required=True,
        help="columns that a group should agree in",
    )
    exceptions_cmd.add_argument(
        "--keep", nargs="+", default=[], help="further columns to list, such as an id"
    )
    exceptions_cmd.add_argument(
        "--mend",
        action="store_true",
        help="return all rows with their majority's values",
    )
    exceptions_cmd.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )
    exceptions_cmd.add_argument("--output", help=result_help)
    exceptions_cmd.set_defaults(command=_exceptions)

    references_cmd = subparsers.add_parser(
        "references", help="find the columns on which any CSV tables can be joined"
    )
    references_cmd.add_argument(
        "csv", nargs="+", help="one CSV file or folder per table"
    )
    references_cmd.add_argument(
        "--allow", type=int, default=0, help="percentage of cells without a match"
    )
    references_cmd.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )
    references_cmd.add_argument("--output", help=result_help)
    references_cmd.set_defaults(command=_references)

    audit_cmd = subparsers.add_parser(
        "audit", help="list the malformed records of any CSV files"
    )
    audit_cmd.add_argument(
        "csv", help="CSV file, or a folder of files with headers of their own"
    )
    audit_cmd.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )
    audit_cmd.add_argument("--output", help=result_help)
    audit_cmd.set_defaults(command=_audit)

    build_cmd = subparsers.add_parser(
        "build", help="build and check the star from CSV files"
    )
    build_cmd.add_argument(
        "--batches", required=True, help="batch CSV file, or a folder of them"
    )
    build_cmd.add_argument("--countries", required=True, help="country CSV file")
    build_cmd.add_argument(
        "--data", required=True, help="folder of the header and value dictionaries"
    )
    build_cmd.add_argument("--output", required=True, help="root folder of the star")
    build_cmd.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted batch cells may hold line breaks",
    )
    build_cmd.add_argument("--in-place", action="store_true", help=in_place_help)
    build_cmd.set_defaults(command=_build)

    export_cmd = subparsers.add_parser(
        "build-from-export", help="build the star from a dataframe's CSV export"
    )
    export_cmd.add_argument(
        "export", help="CSV file with an unnamed index column, or a folder of them"
    )
    export_cmd.add_argument(
        "--data", required=True, help="folder of the country list and value dictionary"
    )
    export_cmd.add_argument("--output", required=True, help="root folder of the star")
    export_cmd.add_argument(
        "--set-aside",
        action="store_true",
        help="store malformed records instead of failing",
    )
    export_cmd.add_argument(
        "--recover",
        action="store_true",
        help="set aside only the line of a stray quote",
    )
    export_cmd.add_argument("--in-place", action="store_true", help=in_place_help)
    export_cmd.set_defaults(command=_build_from_export)

    for csv_cmd in (
        profile_cmd,
        dependencies_cmd,
        exceptions_cmd,
        references_cmd,
        export_cmd,
    ):
        csv_cmd.add_argument(
            "--encoding", default=UTF_8, help="a single-byte code page, such as cp1256"
        )

    max_loss_help = "do not publish if an academic year would lose over this percentage of its facts"
    for gated_cmd in (build_cmd, export_cmd):
        gated_cmd.add_argument(
            "--most-lost", type=float, metavar="PERCENT", help=max_loss_help
        )
        gated_cmd.add_argument(
            "--sound-keys",
            action="store_true",
            help="do not publish if `check` would fail",
        )

    report_cmd = subparsers.add_parser(
        "report", help="check, count and list a stored star; it is only read"
    )
    report_cmd.add_argument("--star", required=True, help="root folder of the star")
    report_cmd.add_argument("--output", help=result_help)
    report_cmd.set_defaults(command=_report)

    editions_cmd = subparsers.add_parser(
        "editions", help="list a published star's editions, or go back to one"
    )
    editions_cmd.add_argument("--star", required=True, help="root folder of the star")
    editions_cmd.add_argument(
        "--restore", type=int, metavar="N", help="make edition N the current one again"
    )
    editions_cmd.add_argument(
        "--expired", type=int, metavar="KEEP", help="list folders beyond the last KEEP"
    )
    editions_cmd.add_argument(
        "--compare",
        type=int,
        nargs=2,
        metavar="N",
        help="count changes between editions",
    )
    editions_cmd.set_defaults(command=_editions)

    compact_cmd = subparsers.add_parser(
        "compact", help="merge the small files of a star that grows load by load"
    )
    compact_cmd.add_argument("--star", required=True, help="root folder of the star")
    compact_cmd.set_defaults(command=_compact)

    mart_cmd = subparsers.add_parser(
        "mart-report", help="report by specialization from a stored reporting copy"
    )
    mart_cmd.add_argument(
        "mart",
        help=f"the folder {stored.SPECIALIZATION_MART_TABLE} that the mart job has written",
    )
    mart_cmd.add_argument("--output", help=result_help)
    mart_cmd.set_defaults(command=_mart_report)

    run_cmd = subparsers.add_parser("run", help="run one batch job")
    run_cmd.add_argument("job", choices=sorted(get_jobs()), metavar="JOB")
    run_cmd.add_argument("--data", help=data_help)
    run_cmd.add_argument(
        "--star",
        help="for jobs on a star: read this stored one instead of building one",
    )
    run_cmd.add_argument(
        "--year", help="for the jobs that reissue a year: the academic year to replace"
    )
    run_cmd.add_argument(
        "--output", help=f"keep the job's tables here, and {result_help}"
    )
    run_cmd.set_defaults(command=_run)

    stream_cmd = subparsers.add_parser(
        "stream", help="keep a table current from arriving files"
    )
    stream_cmd.add_argument("stream", choices=_STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_cmd.add_argument("--data", required=True, help=data_help)
    stream_cmd.add_argument(
        "--output", required=True, help="root folder of the tables and checkpoint"
    )
    stream_cmd.add_argument(
        "--interval", help="keep running at this pace, e.g. '5 minutes'"
    )
    stream_cmd.add_argument("--max-files", type=int, help="most files per micro-batch")
    stream_cmd.set_defaults(command=_stream)

    check_cmd = subparsers.add_parser(
        "check", help="check a stored star's keys; exit with 1 on any fault"
    )
    check_cmd.add_argument("--star", required=True, help="root folder of the star")
    check_cmd.set_defaults(command=_check)

    sql_cmd = subparsers.add_parser("sql", help="query a stored star")
    sql_cmd.add_argument(
        "query", help="Spark SQL on scholarships, countries and specializations"
    )
    sql_cmd.add_argument("--star", required=True, help="root folder of the star")
    sql_cmd.add_argument("--output", help=result_help)
    sql_cmd.set_defaults(command=_sql)
    return parser
