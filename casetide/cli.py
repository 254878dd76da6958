"""Command line for the jobs.

    spark-submit casetide/cli.py ingest-files TABLE FOLDER --base s3://bucket/tables
    spark-submit casetide/cli.py ingest-topic TABLE TOPIC --servers host:9092 --base s3://bucket/tables
    spark-submit casetide/cli.py export-day TABLE 2025-03-12 INDEX_LOCATION --base s3://bucket/tables

(``python -m casetide.cli ...`` works the same with a local session.)
"""

from __future__ import annotations

import argparse

from casetide.plans import ingest
from casetide.schemas import DEFAULT_TOPIC
from casetide.session import build_session
from casetide.sources import store
from casetide.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casetide")
    sub = parser.add_subparsers(dest="command", required=True)
    files = sub.add_parser("ingest-files", help="load daily report files into the facts table")
    files.add_argument("table")
    files.add_argument("folder")
    files.add_argument("--base", required=True, help="folder holding the tables")
    topic = sub.add_parser("ingest-topic", help="keep the facts table current from the report topic")
    topic.add_argument("table")
    topic.add_argument("topic", nargs="?", default=DEFAULT_TOPIC)
    topic.add_argument("--servers", required=True)
    topic.add_argument("--base", required=True)
    topic.add_argument("--trigger", default=jobs.DEFAULT_TRIGGER)
    export = sub.add_parser("export-day", help="export one report day as search documents")
    export.add_argument("table")
    export.add_argument("day")
    export.add_argument("index")
    export.add_argument("--base", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"casetide-{args.command}")
    name = store.table_name(args.table)
    facts = f"{args.base.rstrip('/')}/{name}"
    if args.command == "ingest-files":
        ingest.ingest_report_folder(spark, name, args.folder, facts, f"{facts}_rejects")
    elif args.command == "ingest-topic":
        jobs.start_topic_ingest(spark, name, args.topic, args.servers, args.base, args.trigger).awaitTermination()
    else:
        store.ensure_table(spark, name, facts, ingest.FACTS_TABLE_DDL)
        ingest.export_day_documents(spark, name, args.day, args.index)


if __name__ == "__main__":
    main()
