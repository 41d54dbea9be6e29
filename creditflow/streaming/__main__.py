"""Run the pipeline's streaming jobs until stopped (or once, with ``--once``).

    python -m creditflow.streaming scorer      --requests T --decisions T --model PATH
                                               --quarantine PATH --checkpoint PATH
    python -m creditflow.streaming landing     --requests T --decisions T --landing PATH
                                               --quarantine PATH --checkpoint PATH
    python -m creditflow.streaming dedupe      --requests T --output PATH --checkpoint PATH
    python -m creditflow.streaming merge       --requests T --decisions T --warehouse PATH
                                               --checkpoint PATH
    python -m creditflow.streaming load        --landing PATH --warehouse PATH --checkpoint PATH
    python -m creditflow.streaming publish     --requests T --request-file CSV
                                               [--fraction 0.001] [--seed N]
    python -m creditflow.streaming train       --history CSV --model PATH

A topic ``T`` is ``kafka://HOST:PORT/TOPIC`` (needs Spark's Kafka connector
package) or the path of a Parquet topic folder. The landing and merge jobs
profile the request topic for hot ids before their first start and keep the
result with the checkpoint. Restarting with the same checkpoint resumes from
the last committed batch. ``load`` merges newly committed landing files into
the warehouse's fact and keeps its marts current. ``publish`` is one producer round: it samples the
request file and appends the sampled applications to the request topic. ``train`` fits the
scorer's model on a labelled history and publishes it to the path if it is good enough.
"""

from __future__ import annotations

import argparse
import secrets

from creditflow.operators.joins import hot_keys
from creditflow.operators.messages import encode_requests
from creditflow.operators.model import load_published
from creditflow.operators.sampling import sample_rows
from creditflow.operators.warehouse import Warehouse
from creditflow.plans.models import train_from_csv
from creditflow.schemas import LANDING
from creditflow.session import build_session
from creditflow.sources.csv_files import read_csv_typed
from creditflow.sources.topics import FileTopic, KafkaTopic
from creditflow.streaming.dedupe import start_dedupe
from creditflow.streaming.landing_join import start_landing_join
from creditflow.streaming.merge import start_landing_merge, start_stream_merge
from creditflow.streaming.scoring import start_scorer
from creditflow.streaming.sinks import await_all


def topic(spark, spec: str, name: str):
    """A topic from ``kafka://HOST:PORT/TOPIC`` or a Parquet folder path."""
    if spec.startswith("kafka://"):
        servers, _, topic_name = spec[len("kafka://"):].partition("/")
        return KafkaTopic(spark, servers, topic_name or name)
    return FileTopic(spark, spec, name)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m creditflow.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["scorer", "landing", "dedupe", "merge", "load",
                                        "publish", "train"])
    parser.add_argument("--requests")
    parser.add_argument("--decisions")
    parser.add_argument("--model")
    parser.add_argument("--landing")
    parser.add_argument("--quarantine")
    parser.add_argument("--output")
    parser.add_argument("--warehouse")
    parser.add_argument("--checkpoint")
    parser.add_argument("--request-file", help="headed CSV request file to publish from")
    parser.add_argument("--history", help="headed CSV of labelled history to train on")
    parser.add_argument("--fraction", type=float, default=0.001)
    parser.add_argument("--seed", type=int, help="repeats a round; by default each round draws anew")
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    parser.add_argument("--state-partitions", type=int,
                        help="partitions of a new stream's state, fixed at its first start; one per core by default")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="KEY=VALUE Spark setting")
    args = parser.parse_args()

    spark = build_session(args.master, "creditflow-stream",
                          dict(item.split("=", 1) for item in args.conf))
    once = args.once
    if args.job == "load":
        if not (args.landing and args.warehouse and args.checkpoint):
            parser.error("load needs --landing, --warehouse and --checkpoint")
        landed = spark.readStream.schema(LANDING).parquet(args.landing)
        warehouse = Warehouse(spark, args.warehouse).create()
        await_all([start_landing_merge(landed, warehouse, args.checkpoint, available_now=once)])
        return
    if args.job == "train":
        if not (args.history and args.model):
            parser.error("train needs --history and --model")
        outcome = train_from_csv(spark, args.history, args.model)
        print(outcome)
        if not outcome["published"]:
            raise SystemExit("the model is not good enough; nothing was published")
        return
    if not args.requests:
        parser.error("--requests is required")
    requests = topic(spark, args.requests, "loan-requests")
    if args.job == "publish":
        seed = secrets.randbits(31) if args.seed is None else args.seed
        rows = sample_rows(read_csv_typed(spark, args.request_file), args.fraction, seed)
        requests.append(encode_requests(rows))
        return
    if not args.checkpoint:
        parser.error("--checkpoint is required for streaming jobs")
    if args.job == "scorer":
        model = load_published(args.model)
        if model is None:
            raise SystemExit(f"no model published under {args.model}")
        queries = start_scorer(model, requests.read_stream(),
                               topic(spark, args.decisions, "loan-decisions"),
                               args.quarantine, args.checkpoint, available_now=once)
    elif args.job == "landing":
        decisions = topic(spark, args.decisions, "loan-decisions")
        queries = start_landing_join(requests.read_stream(), decisions.read_stream(),
                                     args.landing, args.quarantine, args.checkpoint,
                                     available_now=once, hot=lambda: hot_keys(requests.read(), decisions.read()),
                                     state_partitions=args.state_partitions)
    elif args.job == "dedupe":
        queries = [start_dedupe(requests.read_stream(), args.output, args.checkpoint,
                                available_now=once, state_partitions=args.state_partitions)]
    else:
        decisions = topic(spark, args.decisions, "loan-decisions")
        warehouse = Warehouse(spark, args.warehouse).create()
        queries = [start_stream_merge(requests.read_stream(), decisions.read_stream(),
                                      warehouse, args.checkpoint, available_now=once,
                                      hot=lambda: hot_keys(requests.read(), decisions.read()),
                                      state_partitions=args.state_partitions)]
    await_all(queries)


if __name__ == "__main__":
    main()
