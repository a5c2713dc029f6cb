"""Streaming jobs that score endpoint calls and monitor endpoint traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, RecommendationConfig
from softrec.functions.dates import truncate_to_utc_hour
from softrec.operators.calls import CALL_ERRORS, parse_calls
from softrec.operators.requests import validate
from softrec.operators.responses import ranked_rows
from softrec.operators.strategies import resolve_strategies
from softrec.plans.serve import Service
from softrec.runtime import ALLOW_DUPLICATE_JSON_KEYS, run_concurrently, switched
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import APPEND, KeyedTable, VersionedTable
from softrec.streaming.deduplication import deduplicate_stream
from softrec.streaming.runner import AVAILABLE_NOW, Trigger, run_stream


def score_calls(
    inputs: Inputs, service: Service, output: str, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Score each call exactly once and return all responses so far, with one row per call, item and rank.

    Appends to three tables: ``calls`` for raw calls, ``answers`` for responses, and ``errors`` for failed calls and
    rejected items.
    """
    service.store_history()
    calls_table, answers_table, errors_table = (
        VersionedTable(inputs.spark, f"{output}/{name}", APPEND)
        for name in ("calls", "answers", "errors")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls_table.write_batch(batch_df, batch_id)
        answers_df, rejected_df = service.handle(
            parse_calls(calls_table.read([batch_id], batch_df.schema))
        )
        run_concurrently(
            inputs.spark,
            lambda: answers_table.write_batch(
                ranked_rows(answers_df, ["call_id", "item_no"]), batch_id
            ),
            lambda: errors_table.write_batch(
                rejected_df.select("call_id", "item_no", "user_id", "error"), batch_id
            ),
        )

    calls_df = inputs.stream("endpoint_calls", trigger.files_per_batch).select(
        "call_id", "content_type", "body"
    )
    with switched(inputs.spark, ALLOW_DUPLICATE_JSON_KEYS):
        run_stream(
            deduplicate_stream(calls_df, ["call_id"]),
            "append",
            process_batch,
            output,
            trigger,
        )
    return answers_table.read()


def monitor_traffic(
    inputs: Inputs,
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
    config: RecommendationConfig = DEFAULTS.recommendation,
) -> DataFrame:
    """Update and return ``traffic``: counts of calls, failures, items, rejections and distinct users per UTC hour."""
    strategies = resolve_strategies(
        inputs.read_optional("custom_strategies"), config.strategies
    )
    calls_df = inputs.stream("endpoint_calls", trigger.files_per_batch).select(
        "call_id",
        truncate_to_utc_hour(F.col("called_at")).alias("hour_start"),
        "content_type",
        "body",
    )
    items_df = validate(parse_calls(calls_df, keep_empty=True), strategies, config)

    is_item = F.col("item_no") > 0
    is_valid = F.col("error").isNull()
    hourly_traffic_df = (
        deduplicate_stream(
            _to_traffic_events(items_df),
            ["hour_start", "call_id", "item_no", "user_id"],
        )
        .groupBy("hour_start")
        .agg(
            F.count_if(F.col("item_no") <= 1).alias("n_calls"),
            F.count_if(F.col("error").isin(*CALL_ERRORS)).alias("n_failed_calls"),
            F.count_if(is_item).alias("n_items"),
            F.count_if(is_item & ~is_valid).alias("n_rejected"),
            F.count_if(is_item & is_valid & F.col("strategy_replaced")).alias(
                "n_strategy_replaced"
            ),
            F.count("user_id").alias("n_users"),
        )
    )
    table = KeyedTable(inputs.spark, f"{output}/traffic", ["hour_start"])
    with switched(inputs.spark, ALLOW_DUPLICATE_JSON_KEYS):
        run_stream(hourly_traffic_df, "update", table.upsert, output, trigger)
    return table.read()


def _to_traffic_events(items_df: DataFrame) -> DataFrame:
    """Explode each item into an item event (null user ID) and, if valid, a user event (null item key).

    This lets a single deduplication drop both redelivered items and repeat users within the same hour.
    """
    is_user_event = F.col("is_about_user")
    user_event_flags = F.when(F.col("error").isNull(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return items_df.withColumn("is_about_user", F.explode(user_event_flags)).select(
        "hour_start",
        F.when(~is_user_event, F.col("call_id")).alias("call_id"),
        F.when(~is_user_event, F.col("item_no")).alias("item_no"),
        F.when(is_user_event, F.col("user_id")).alias("user_id"),
        "error",
        "strategy_replaced",
    )
