"""The streaming scorer: one decision message per valid request message.

The published model is loaded once when the job starts and applied with
``PipelineModel.transform`` inside the stream's plan (JVM-side, no Python
per row). Payloads that cannot be decoded get no decision; a second query
appends them to a quarantine folder instead of failing the stream. A
non-finite number never reaches the model, so it is never approved.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditflow.operators.messages import (
    encode_decisions, quarantine_requests, valid_request_fields,
)
from creditflow.operators.model import FEATURES, score
from creditflow.streaming.sinks import parquet_sink


def decide(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Decision messages (``key``, ``value`` '0'/'1') for the valid request messages."""
    valid = valid_request_fields(requests).select("key", *FEATURES)
    return encode_decisions(score(model, valid))


def start_scorer(model: PipelineModel, requests: DataFrame, decision_topic,
                 quarantine_dir: str, checkpoint_root: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start scoring ``requests`` into ``decision_topic`` and quarantining bad payloads.

    ``decision_topic`` is a :class:`~creditflow.sources.topics.FileTopic` or
    :class:`~creditflow.sources.topics.KafkaTopic`.
    """
    decisions = decide(model, requests)
    score_query = decision_topic.append_stream(decisions, f"{checkpoint_root}/score",
                                               available_now=available_now)
    bad_query = parquet_sink(quarantine_requests(requests), quarantine_dir,
                              f"{checkpoint_root}/quarantine", available_now)
    return [score_query, bad_query]
