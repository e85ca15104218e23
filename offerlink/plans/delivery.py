"""Delivering files to the runner and recording every attempt."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from offerlink.functions.text import is_blank
from offerlink.operators import dispatch, staged
from offerlink.operators.dispatch import Runner
from offerlink.operators.staged import DELIVERY
from offerlink.sources.folders import materialize
from offerlink.sources.workspace import Workspace

log = logging.getLogger(__name__)

REMOVAL_KEY = ["removal_id"]
SKIPPED = "SKIPPED"


def deliver(
    workspace: Workspace,
    runner: Runner,
    deliveries: DataFrame,
    files: DataFrame,
    key_columns: list[str] = DELIVERY,
    afresh: bool = False,
) -> DataFrame:
    """Send the deliveries, keyed by `DELIVERY` or `REMOVAL_KEY`, and return them with outcomes.

    `files` provides `file_name` and either `csv_text` or `folder`, and is read once. A delivery
    without a file fails without calling the handler. Unless `afresh` is set, deliveries whose final
    attempt is already recorded are skipped, so an interrupted job can be restarted safely. Outcomes
    are derived from the stored attempts, so evaluating the result does not call the handler.
    """
    if workspace.spark.conf.get("spark.speculation", "false").lower() == "true":
        log.warning(
            "spark.speculation is on, so a slow delivery may be sent twice at once"
        )
    prior_attempts = (
        workspace.tries.read().limit(0)
        if afresh
        else read_tries(workspace, deliveries, key_columns[0])
    )
    pending = dispatch.unfinished(
        deliveries.select(key_columns), prior_attempts, key_columns
    )
    requests = dispatch.join_delivery_files(
        pending, _filter_files_with_content(files, key_columns), runner
    )
    requests = requests.select("*", _idempotency_key(key_columns))
    new_attempts = workspace.tries.record(
        lambda journal: dispatch.call_handler(requests, runner, journal)
    )
    return dispatch.with_outcomes(
        deliveries, prior_attempts.unionByName(new_attempts), key_columns
    )


def deliver_staged(
    workspace: Workspace, runner: Runner, deliveries: DataFrame, staged_files: DataFrame
) -> DataFrame:
    """Deliver from a table of staged files, and store each outcome with its file's record count."""
    deliveries = materialize(deliveries, "deliveries")
    outcomes = deliver(
        workspace, runner, deliveries, staged.campaign_files(staged_files)
    )
    return workspace.deliveries.replace(outcomes)


def deliver_removals(
    workspace: Workspace, runner: Runner, removal_files: DataFrame
) -> DataFrame:
    """Deliver account lists to the removal job, and store and return each list's outcome.

    Lists with a blank file name or null content are skipped.
    """
    named_files = removal_files.filter(~is_blank(col("file_name")))
    outcomes = deliver(
        workspace, runner, removal_files.select(REMOVAL_KEY), named_files, REMOVAL_KEY
    )
    outcome = when(col("tries") == 0, SKIPPED).otherwise(col("status"))
    return workspace.removals.replace(outcomes.withColumn("outcome", outcome))


def read_tries(workspace: Workspace, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Read the stored attempts within the id range of `ids_df`, so the scan can skip other runs."""
    if workspace.tries.is_new():
        return workspace.tries.read()
    min_id, max_id = ids_df.agg(F.min(id_column), F.max(id_column)).first()
    return workspace.tries.read(col(id_column).between(min_id, max_id))


def _filter_files_with_content(files: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the files with non-null content, inline or in a folder. Empty files are included."""
    content_columns = [name for name in ("csv_text", "folder") if name in files.columns]
    return files.filter(coalesce(*content_columns).isNotNull()).select(
        *key_columns, "file_name", *content_columns
    )


def _idempotency_key(key_columns: list[str]) -> Column:
    job_type = lit("remove" if key_columns == REMOVAL_KEY else "link")
    return concat_ws("/", job_type, *key_columns).alias("idempotency_key")
