"""Command line for the segment-view streams: ``python -m viewlytics.streaming.app --servers ... --archive ...``.

Subscribes to the topic, then runs the JSON archive and the running segment counts as two queries with their own
checkpoints until stopped; a failure in either ends the application with an error.
"""

from __future__ import annotations

import argparse

from viewlytics.session import build_session
from viewlytics.sources.bus import SEGMENT_TOPIC, kafka_source
from viewlytics.streaming.segments import run_segment_streams


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run both segment-view queries until they stop or fail."""
    parser = argparse.ArgumentParser(description="Archive segment views and keep running counts per segment.")
    parser.add_argument("--servers", required=True, help="bus bootstrap servers, host:port[,host:port]")
    parser.add_argument("--topic", default=SEGMENT_TOPIC)
    parser.add_argument("--starting-offsets", default="latest", help="used only on a query's first run")
    parser.add_argument("--archive", required=True, help="folder for the JSON archive")
    parser.add_argument("--counts", required=True, help="folder for the running-count change log")
    parser.add_argument("--checkpoints", required=True, help="shared folder for the two query checkpoints")
    parser.add_argument("--interval", default="30 seconds", help="micro-batch interval")
    args = parser.parse_args(argv)
    spark = build_session("viewlytics-streams")
    records = kafka_source(spark, args.servers, args.topic, args.starting_offsets)
    run_segment_streams(records, args.archive, f"{args.checkpoints}/archive", args.counts,
                        f"{args.checkpoints}/counts", {"processingTime": args.interval})


if __name__ == "__main__":
    main()
