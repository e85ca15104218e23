"""Link accounts to invoice-instalment campaigns on Spark, with an audit trail."""

from offerlink.context import RunContext
from offerlink.functions.status import ExitCode
from offerlink.handler import Delivery, RetryPolicy
from offerlink.operators.dispatch import Runner
from offerlink.plans.link import LinkJob
from offerlink.plans.run_log import RunReport
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace
from offerlink.streaming.jobs import Streams

__all__ = [
    "Delivery",
    "ExitCode",
    "LinkJob",
    "RetryPolicy",
    "RunContext",
    "RunReport",
    "Runner",
    "Sources",
    "Streams",
    "Workspace",
]
