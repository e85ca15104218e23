"""Delivery history queries based on the job runner's attempts and logs."""

from pyspark.sql import DataFrame, SparkSession

from offerlink.operators import attempts, dispatch, log_templates
from offerlink.operators.runs import count_campaign_outcomes
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery's outcome with limits of 3 and 50 attempts."""
    return attempts.resolve_attempts(
        Sources(spark, data_dir).read("job_attempts"), caps=(3, 50)
    )


def tally_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed campaigns per run."""
    return count_campaign_outcomes(
        attempts.delivery_statuses(Sources(spark, data_dir).read("job_attempts"))
    )


def collect_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each attempt's log lines into a single string."""
    return attempts.collect_logs(Sources(spark, data_dir).read("job_log_lines"))


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each campaign's status and log for all past runs, and return the stored rows."""
    sources = Sources(spark, data_dir)
    results = attempts.delivery_results(
        sources.read("job_attempts"), sources.read("job_log_lines")
    )
    return Workspace.scratch(spark).results.replace(results)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each attempt's status and show where a looser success check would be wrong."""
    return attempts.compare_success_criteria(
        Sources(spark, data_dir).read("job_attempts")
    )


def campaign_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's delivery success rate and runner time spent on failed attempts."""
    return attempts.campaign_reliability(Sources(spark, data_dir).read("job_attempts"))


def dispatch_concurrency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run stayed within the limit of five concurrent deliveries."""
    return attempts.peak_concurrency(Sources(spark, data_dir).read("job_attempts"))


def retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes and cumulative linked rows for each round of delivery attempts."""
    sources = Sources(spark, data_dir)
    return dispatch.retry_rounds(
        sources.read("staged_snapshots"), sources.read("runner_replies")
    )


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each campaign's recurring log templates and their share of warnings and errors."""
    sources = Sources(spark, data_dir)
    return log_templates.extract_message_templates(
        sources.read("job_log_lines"), sources.read("job_attempts")
    )
