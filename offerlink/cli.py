"""CLI commands: `link`, `backfill`, `resume`, `remove`, `withdraw`, `publish`, `query`."""

import argparse
import getpass
import inspect
import io
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from offerlink.context import RunContext
from offerlink.functions.status import OUTCOME_LABELS, ExitCode
from offerlink.handler import MAX_ATTEMPTS, MAX_CONCURRENT, WAIT_SECONDS, RetryPolicy
from offerlink.operators.dispatch import Runner
from offerlink.operators.runs import ON_DEMAND_MODE, SCHEDULED_MODE
from offerlink.plans.delivery import SKIPPED, deliver_removals
from offerlink.plans.link import LinkJob
from offerlink.plans.removal import REMOVAL_FAILED, remove_withdrawn
from offerlink.queries import discover_queries
from offerlink.sources import folders
from offerlink.sources.inputs import Sources
from offerlink.sources.recorded_runner import (
    accepting_runner,
    create_campaign_runner,
    create_removal_runner,
)
from offerlink.sources.workspace import Workspace

log = logging.getLogger("offerlink")

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 for success, 1 for failure, 2 for no data."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"offerlink {options.command}").getOrCreate()
    if options.command == "query":
        return _run_query(spark, options).value
    workspace = Workspace(spark, options.workspace)
    if options.command == "publish":
        workspace.ledger.publish(options.database, options.table)
        return ExitCode.SUCCESS.value

    context = RunContext(
        run_id=options.run_id,
        user=options.user or getpass.getuser(),
        mode=SCHEDULED_MODE if options.on_request is None else ON_DEMAND_MODE,
        note=options.on_request,
        log_folder=options.log_folder or workspace.path("logs"),
        success_recipients=options.notify,
        operators=options.operators,
    )
    with _configure_logging(spark, context.log_path):
        try:
            exit_code = options.run(
                options, Sources(spark, options.sources), workspace, context
            )
        except Exception:
            log.exception("Run %s failed", context.run_id)
            exit_code = ExitCode.FAILURE
        log.info("Run %s ended with %s", context.run_id, OUTCOME_LABELS[exit_code])
    return exit_code.value


def _run_link(
    options: Options, sources: Sources, workspace: Workspace, context: RunContext
) -> ExitCode:
    job = LinkJob(workspace, _build_link_runner(options, sources), context)
    report = job.run(sources, options.cutoff, options.replay)
    log.info("Summary: %s", report.summary.asDict())
    return report.exit_code


def _run_backfill(
    options: Options, sources: Sources, workspace: Workspace, context: RunContext
) -> ExitCode:
    job = LinkJob(workspace, _build_link_runner(options, sources), context)
    exit_code_counts = _count_by_column(job.backfill(sources), "exit_code")
    if ExitCode.FAILURE in exit_code_counts:
        return ExitCode.FAILURE
    return (
        ExitCode.SUCCESS if ExitCode.SUCCESS in exit_code_counts else ExitCode.NO_DATA
    )


def _resume(
    options: Options, sources: Sources, workspace: Workspace, context: RunContext
) -> ExitCode:
    job = LinkJob(workspace, _build_link_runner(options, sources), context)
    history_tables = ("link_runs", "staged_snapshots", "staged_files", "job_attempts")
    campaigns = (
        job.resume(*map(sources.read, history_tables))
        if options.history
        else job.resume_own()
    )
    return (
        ExitCode.SUCCESS if _count_by_column(campaigns, "action") else ExitCode.NO_DATA
    )


def _run_remove(
    options: Options, sources: Sources, workspace: Workspace, _: RunContext
) -> ExitCode:
    removal_runner = _build_runner(
        options,
        options.handler,
        lambda: create_removal_runner(
            sources.read("job_attempts"), options.max_attempts
        ),
    )
    outcome_counts = _count_by_column(
        deliver_removals(workspace, removal_runner, sources.read("removal_files")),
        "outcome",
    )
    return ExitCode.SUCCESS if outcome_counts.keys() - {SKIPPED} else ExitCode.NO_DATA


def _run_withdraw(
    options: Options, sources: Sources, workspace: Workspace, context: RunContext
) -> ExitCode:
    if not (options.rehearse or options.removal_handler):
        raise ValueError("Withdrawing needs --removal-handler as well as --handler")
    removal_runner = _build_runner(options, options.removal_handler, accepting_runner)
    links = remove_withdrawn(
        workspace,
        context,
        sources,
        removal_runner,
        _build_link_runner(options, sources),
    )
    outcome_counts = _count_by_column(links, "outcome")
    if REMOVAL_FAILED in outcome_counts:
        return ExitCode.FAILURE
    return ExitCode.SUCCESS if outcome_counts else ExitCode.NO_DATA


def _run_query(spark: SparkSession, options: Options) -> ExitCode:
    result = discover_queries()[options.name](spark, options.sources)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return ExitCode.SUCCESS


def _count_by_column(df: DataFrame, column: str) -> dict:
    counts = dict(df.groupBy(column).count().collect())
    log.info("By %s: %s", column, counts)
    return counts


def _build_link_runner(options: Options, sources: Sources) -> Runner:
    return _build_runner(
        options,
        options.handler,
        lambda: create_campaign_runner(
            sources.read("runner_replies"), options.max_attempts
        ),
    )


def _build_runner(
    options: Options, handler_name: str | None, dry_run_factory: Callable[[], Runner]
) -> Runner:
    if options.rehearse:
        return replace(dry_run_factory(), max_concurrent=options.max_concurrent)
    retry_policy = RetryPolicy(
        options.max_attempts,
        options.pause_seconds,
        timeout_seconds=options.timeout_seconds,
    )
    return Runner(
        pkgutil.resolve_name(handler_name), retry_policy, options.max_concurrent
    )


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str):
        """Exit with code 1, since a scheduler would interpret argparse's default 2 as "no data"."""
        self.exit(
            ExitCode.FAILURE.value, f"{self.format_usage()}{self.prog}: {message}\n"
        )


def _build_parser() -> argparse.ArgumentParser:
    common = _ArgumentParser(add_help=False)
    common.add_argument("--sources", required=True, help="folder of the input tables")
    common.add_argument(
        "--workspace", required=True, help="shared folder for all outputs"
    )
    runner_group = common.add_mutually_exclusive_group(required=True)
    runner_group.add_argument(
        "--handler", metavar="MODULE:FUNCTION", help="what delivers a file"
    )
    runner_group.add_argument(
        "--rehearse", action="store_true", help="answer from recorded replies"
    )
    common.add_argument(
        "--max-attempts", type=int, default=MAX_ATTEMPTS, help="tries per file"
    )
    common.add_argument(
        "--pause-seconds", type=float, default=1.0, help="first pause of a retry"
    )
    common.add_argument(
        "--timeout-seconds", type=float, default=WAIT_SECONDS, help="limit per try"
    )
    common.add_argument(
        "--max-concurrent", type=int, default=MAX_CONCURRENT, help="files at once"
    )
    common.add_argument(
        "--run-id", default="", help="an earlier run's id restarts that run"
    )
    common.add_argument("--user", help="who is running the job")
    common.add_argument(
        "--on-request", nargs="?", const="", metavar="NOTE", help="not scheduled"
    )
    common.add_argument("--notify", metavar="A,B", help="who is told of a success")
    common.add_argument(
        "--operators", default="operators", help="who is told of anything else"
    )
    common.add_argument(
        "--log-folder", help="shared folder for the run's log; else the workspace"
    )

    parser = _ArgumentParser(
        prog="offerlink", description="Link accounts to instalment campaigns."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job_command(
        name: str, run: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, parents=[common], help=help_text)
        command.set_defaults(run=run)
        return command

    link = add_job_command("link", _run_link, "link one cutoff, or replay a run")
    target_group = link.add_mutually_exclusive_group()
    target_group.add_argument(
        "cutoff", nargs="?", help="year-month-day; today if left out"
    )
    target_group.add_argument(
        "--replay", metavar="RUN_ID", help="send this run's staging again"
    )
    add_job_command("backfill", _run_backfill, "link every cutoff in the calendar")
    resume = add_job_command(
        "resume", _resume, "finish the workspace's runs that were killed"
    )
    resume.add_argument(
        "--history", action="store_true", help="finish those in link_runs instead"
    )
    add_job_command("remove", _run_remove, "deliver the removal files")
    withdraw = add_job_command(
        "withdraw", _run_withdraw, "remove accounts whose offers were withdrawn"
    )
    withdraw.add_argument(
        "--removal-handler", metavar="MODULE:FUNCTION", help="what removes them"
    )

    publish = commands.add_parser(
        "publish", help="offer the ledger to plain SQL under a name"
    )
    publish.add_argument("database")
    publish.add_argument("table")
    publish.add_argument(
        "--workspace", required=True, help="shared folder for all outputs"
    )
    query = commands.add_parser("query", help="run a ready-made report or rehearsal")
    query_commands = query.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query_fn in discover_queries().items():
        subparser = query_commands.add_parser(name, help=inspect.getdoc(query_fn))
        subparser.add_argument(
            "--sources", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else a preview is shown"
        )
    return parser


@contextmanager
def _configure_logging(spark: SparkSession, log_path: str) -> Iterator[None]:
    """Log to the console, and write the buffered log to shared storage on exit.

    If the file already exists, as it does after a restart, a numeric suffix is appended.
    """
    buffer = io.StringIO()
    handlers = [logging.StreamHandler(buffer), logging.StreamHandler()]
    formatter = logging.Formatter("{asctime} {levelname} {name}: {message}", style="{")
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(formatter)
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
        for path in chain([log_path], (f"{log_path}.{suffix}" for suffix in count(2))):
            with suppress(FileExistsError):
                folders.write_text(spark, path, buffer.getvalue())
                break
