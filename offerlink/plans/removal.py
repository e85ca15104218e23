"""Remove accounts from campaigns whose offers have been withdrawn from the source.

The removal job has no campaign parameter: it removes all of an account's links. Links that are
still valid must therefore be redelivered afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from offerlink import schemas
from offerlink.context import RunContext
from offerlink.functions.status import is_success
from offerlink.operators import ledger_reports
from offerlink.operators.dispatch import Runner
from offerlink.operators.hot_keys import distinct_ranges, look_up
from offerlink.operators.staged import DELIVERY
from offerlink.plans import staging
from offerlink.plans.delivery import REMOVAL_KEY, deliver
from offerlink.plans.recording import record
from offerlink.sources.campaign_files import build_campaign_folder_path
from offerlink.sources.folders import generate_unique_name, materialize
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace

REMOVAL_FAILED = "removal_failed"


def remove_withdrawn(
    workspace: Workspace,
    context: RunContext,
    sources: Sources,
    removal_runner: Runner,
    link_runner: Runner,
) -> DataFrame:
    """Remove accounts with a withdrawn link, relink their valid campaigns, and record both steps.

    Returns the persisted `outcome` of each link of the affected accounts: `removed`, `relinked` or
    `relink_failed`. If the removal fails, every link is `removal_failed` and nothing is relinked.
    No handler is called when there are no affected accounts. A restart with the same run id reuses
    the original removal plan and skips deliveries that are already recorded.
    """
    links = _get_removal_plan(workspace, context, sources)
    if links.isEmpty():
        return workspace.removal_outcomes.read().limit(0)

    accounts = links.select(xxhash64("run_id").alias("removal_id"), "account_id")
    removal_files = _write_account_files(workspace, accounts, "removal_id")
    removal_result = deliver(
        workspace,
        removal_runner,
        removal_files.select(REMOVAL_KEY),
        removal_files,
        REMOVAL_KEY,
    )
    if removal_result.filter(is_success(col("status"))).isEmpty():
        failure_cols = {
            "outcome": lit(REMOVAL_FAILED),
            "tries": lit(0),
            "removed_at": lit(None),
        }
        return workspace.removal_outcomes.replace(links.withColumns(failure_cols))

    is_withdrawn = col("withdrawn")
    files = _write_account_files(workspace, links.filter(~is_withdrawn), "campaign_id")
    files = files.withColumn("run_id", lit(context.run_id))
    statuses = materialize(
        deliver(workspace, link_runner, files.select(DELIVERY), files), "statuses"
    )
    record(workspace, context, links.filter(~is_withdrawn), statuses)

    relink_outcome = when(is_success(col("status")), "relinked").otherwise(
        "relink_failed"
    )
    outcomes = look_up(links, statuses, DELIVERY, "left").withColumns(
        {
            "outcome": when(is_withdrawn, "removed").otherwise(relink_outcome),
            "tries": when(is_withdrawn, 0).otherwise(col("tries")),
            "removed_at": context.collected_at,
        }
    )
    return workspace.removal_outcomes.replace(outcomes)


def _get_removal_plan(
    workspace: Workspace, context: RunContext, sources: Sources
) -> DataFrame:
    """Load the run's removal plan, or build and persist it from source and workspace history."""
    existing_plan = workspace.removal_plans.read(col("run_id") == context.run_id)
    if not existing_plan.isEmpty():
        return existing_plan
    removed_accounts = ledger_reports.removed_accounts(
        sources.read("removal_files"), sources.read("job_attempts")
    ).select("account_id", "requested_at")
    active_links = ledger_reports.links_in_force(
        sources.read("audience_raw"),
        sources.read("link_ledger").unionByName(workspace.ledger.read()),
        removed_accounts.union(
            workspace.removal_outcomes.read().select("account_id", "removed_at")
        ),
    )
    # An empty account id cannot be represented in an account file.
    affected_links = ledger_reports.links_of_withdrawn_accounts(active_links).filter(
        col("account_id") != ""
    )
    return workspace.removal_plans.replace(
        affected_links.withColumn("run_id", lit(context.run_id))
    )


def _write_account_files(
    workspace: Workspace, df: DataFrame, partition_col: str
) -> DataFrame:
    """Write one file of distinct accounts per `partition_col` value and return the file listing."""
    accounts = materialize(
        distinct_ranges(df.select(partition_col, "account_id")), "accounts"
    )
    partition_schema = schemas.columns(**{partition_col: schemas.LONG})
    files = staging.export(workspace, generate_unique_name("removal"), partition_schema)
    files.write(accounts)
    file_listing = accounts.select(partition_col).distinct()
    file_listing = file_listing.withColumns(
        {
            "file_name": concat(partition_col, lit(".csv")),
            "folder": build_campaign_folder_path(lit(files.root), partition_schema),
        }
    )
    return materialize(file_listing, "files")
