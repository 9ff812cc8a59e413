"""Start a job from a shell, for example::

    python -m fleetstream run --source /data/landed --out /data/jobs

``bridge`` turns binary messages into JSON records, ``rollup`` averages JSON
records, ``run`` does both, and ``publish-binary`` writes JSON records in binary
form.  Each takes what is available and ends; started again with the same
folders, it goes on from there.
"""

from __future__ import annotations

import argparse
import json

from fleetstream.plans.jobs import run_binary_publish
from fleetstream.session import build_session, ensure_checkpoint_dir
from fleetstream.sources.topic import FRAMES_TABLE, MESSAGES_TABLE, read_messages, read_topic, stream_frames, stream_messages
from fleetstream.streaming.chain import run_bridge_and_rollup
from fleetstream.streaming.rollup import RollupRun, run_rollup_job
from fleetstream.streaming.transcode import TranscodeRun, start_transcode_job


def main(arguments: list[str] | None = None) -> dict:
    """Run a job and print what it counted or wrote as one line of JSON."""
    parser = argparse.ArgumentParser(prog="fleetstream", description="Vehicle telemetry jobs")
    parser.add_argument("job", choices=["bridge", "rollup", "run", "publish-binary"])
    parser.add_argument("--source", required=True, help="folder of landed topic tables, or the brokers with --live")
    parser.add_argument("--topic", help="name of the topic or its table")
    parser.add_argument("--live", action="store_true", help="read a live topic from its earliest offset")
    parser.add_argument("--out", required=True, help="folder for tables and checkpoints")
    parser.add_argument("--console", action="store_true", help="print each rollup row, or with bridge each message")
    args = parser.parse_args(arguments)

    spark = build_session()
    ensure_checkpoint_dir(spark)
    binary = args.job in ("bridge", "run")
    topic = args.topic or (FRAMES_TABLE if binary else MESSAGES_TABLE)
    if args.job == "publish-binary":
        records = read_topic(spark, args.source, topic, streaming=False) if args.live else read_messages(spark, args.source)
        result = {"runs": run_binary_publish(spark, records, args.out).numbers()}
    else:
        if args.live:
            stream = read_topic(spark, args.source, topic, binary=binary)
        else:
            stream = (stream_frames if binary else stream_messages)(spark, args.source, topic)
        if args.job == "run":
            _, result = run_bridge_and_rollup(spark, stream, args.out, console=args.console)
        elif args.job == "rollup":
            result = run_rollup_job(spark, stream, RollupRun(f"{args.out}/rollup"), console=args.console)
        else:
            run = TranscodeRun(f"{args.out}/bridge")
            start_transcode_job(stream, run, echo=args.console).awaitTermination()
            result = {"json_topic": run.json_table}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
