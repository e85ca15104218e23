"""Tests for runners that replay recorded replies."""

import json
from unittest import mock

from offerlink import Delivery, schemas
from offerlink.handler import call_with_retries
from offerlink.sources.recorded_runner import create_campaign_runner
from tests.support import create_df, values


def test_replies_are_parsed_once_per_delivery_across_retries(spark):
    replies = [(7, n, "FALHA", f"try {n}") for n in range(1, 51)] + [
        (8, 1, "succeeded", "done")
    ]
    runner = create_campaign_runner(
        create_df(spark, schemas.INPUTS["runner_replies"], replies)
    )
    options = dict(values(runner.options))

    def deliver_and_get_logs(campaign_id: int) -> list[str | None]:
        delivery = Delivery(
            "key", campaign_id, f"{campaign_id}.csv", "", None, options.get(campaign_id)
        )
        attempts = call_with_retries(
            runner.handler, delivery, runner.retry, "SUCCEEDED"
        )
        return [attempt.log or attempt.error_text for attempt in attempts]

    with mock.patch("json.loads", wraps=json.loads) as mock_loads:
        assert deliver_and_get_logs(7) == [f"try {n}" for n in range(1, 51)]
        assert deliver_and_get_logs(8) == ["done"]
        assert deliver_and_get_logs(9) == ["LookupError: no reply to try 1"]

    assert mock_loads.call_count == 3
