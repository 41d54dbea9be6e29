"""The landing job: join the request and decision streams and land every pair.

Two streaming queries share the request stream: the join, appending landed
rows to a Parquet folder, and the quarantine, appending undecodable request
messages with their reason. Each has its own checkpoint, which keeps source
offsets and (for the join) the join state of both sides, so a restart
resumes exactly where the last committed batch ended: a request buffered
before a stop still matches a decision that arrives after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditflow.operators.joins import DEFAULT_SALT_BUCKETS, join_decisions, salting_plan
from creditflow.operators.messages import quarantine_requests
from creditflow.streaming.sinks import parquet_sink


def start_landing_join(requests: DataFrame, decisions: DataFrame, landing_dir: str,
                       quarantine_dir: str, checkpoint_root: str,
                       salt_buckets: int = DEFAULT_SALT_BUCKETS,
                       available_now: bool = True,
                       hot: list[bytes] | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the join and the quarantine queries; returns both.

    ``requests`` and ``decisions`` are message streams in the topic envelope.
    With ``available_now`` each query processes what is there and stops;
    otherwise they run until stopped. ``hot`` lists keys to salt widely (see
    :func:`~creditflow.operators.joins.hot_keys`); the list given at the first
    start is kept with the checkpoint and reused by every restart. So is the number of
    ``state_partitions`` that hold the join's state, by default one per core.
    """
    hot, hot_buckets = salting_plan(requests.sparkSession, f"{checkpoint_root}/salting", hot)
    joined = join_decisions(requests, decisions, salt_buckets, hot=hot, hot_buckets=hot_buckets)
    join_query = parquet_sink(joined, landing_dir, f"{checkpoint_root}/join", available_now,
                              state_partitions=state_partitions)
    bad_query = parquet_sink(quarantine_requests(requests), quarantine_dir,
                              f"{checkpoint_root}/quarantine", available_now)
    return [join_query, bad_query]
