"""Command line: build lexicons, rate posts in batch or live, report, ingest.

    python -m moodmill run      --emotion FILE --hashtag FILE --polarity FILE --affect FILE
                                --stopwords FILE --posts DIR --tracks DIR --out DIR [--strict]
    python -m moodmill lexicons --data DIR --out DIR [--strict]
    python -m moodmill rate     --data DIR --out DIR [--rule anchored|majority]
    python -m moodmill stream   --data DIR --landing DIR --out DIR [--trigger 10] [--withdrawn DIR]
    python -m moodmill report   --results DIR [--by-day]
    python -m moodmill ingest   --landing DIR --table DIR [--glob '*.parquet'] [--withdrawn DIR]
    python -m moodmill erase    --accounts FILE --withdrawn DIR [--posts DIR] [--results DIR]

``run`` does the whole batch job from raw text files and prints what became of
every input row.  ``--data`` is a folder holding the lexicon, stopword and track
tables (and ``posts`` for ``rate``).  Raw text files can stand in for the lexicon
and stopword tables: ``--emotion``, ``--hashtag``, ``--polarity``, ``--affect`` and
``--stopwords`` take their paths.  ``lexicons`` writes the lexicon table and the
lines it set aside; with ``--strict`` it stops if there are any.

``report`` merges what ``stream`` has stored since the last report into tables by
day and prints their shares, over all or by day.  ``erase`` adds the account ids
in a text file to the list of withdrawn accounts and erases them from the posts
table and from those results; ``stream`` and ``ingest`` keep out whom the list
names.  Streams and checkpoints need the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import uuid

from moodmill.operators.lexicons import FILE_TABLES
from moodmill.session import build_session

TEXT_FILES = FILE_TABLES | {"stopwords": "stopword_lines"}


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="moodmill")
    sub = ap.add_subparsers(dest="cmd", required=True)
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--data", required=True)
    for name in TEXT_FILES:
        files.add_argument(f"--{name}", help=f"raw text file to read in place of the {TEXT_FILES[name]} table")
    x = sub.add_parser("lexicons", parents=[files], help="write the lexicon table and the lines set aside")
    x.add_argument("--out", required=True)
    x.add_argument("--strict", action="store_true", help="stop if a line cannot be used")
    a = sub.add_parser("run", help="rate posts with lexicons from raw text files and account for every row")
    for name in (*TEXT_FILES, "posts", "tracks", "out"):
        a.add_argument(f"--{name}", required=True)
    a.add_argument("--strict", action="store_true", help="stop if a lexicon line cannot be used")
    p = sub.add_parser("report", help="print the shares of the results a stream has stored")
    p.add_argument("--results", required=True)
    p.add_argument("--by-day", action="store_true")
    e = sub.add_parser("erase", help="erase accounts from stored posts and results, and keep them out")
    e.add_argument("--accounts", required=True, help="text file with an account id on each line")
    e.add_argument("--withdrawn", required=True, help="list of all withdrawn accounts")
    e.add_argument("--posts", help="posts table that ingest keeps")
    e.add_argument("--results", help="folder of the stream's results")
    r = sub.add_parser("rate", parents=[files], help="rate a posts table and write the rated table")
    r.add_argument("--out", required=True)
    r.add_argument("--rule", default="anchored", choices=["anchored", "majority"])
    s = sub.add_parser("stream", parents=[files], help="rate landing post files in 10-second micro-batches until stopped")
    s.add_argument("--landing", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--trigger", type=int, default=10)
    s.add_argument("--glob", default=None)
    s.add_argument("--withdrawn", default=None)
    i = sub.add_parser("ingest", help="merge landed post files into the clean posts table")
    i.add_argument("--landing", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--glob", default="*.parquet")
    i.add_argument("--withdrawn", default=None)
    args = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()

    from moodmill.plans.inputs import Inputs

    if "data" in args:
        given = {table: getattr(args, name) for name, table in TEXT_FILES.items()}
        inp = Inputs(spark, args.data, {table: path for table, path in given.items() if path})
    if args.cmd == "run":
        from moodmill.plans.file_jobs import rate_files

        given = {table: getattr(args, name) for name, table in TEXT_FILES.items()}
        try:
            rate_files(spark, given, args.posts, spark.read.parquet(args.tracks), args.out, args.strict).show()
        except ValueError as fault:
            raise SystemExit(str(fault)) from fault
    elif args.cmd == "lexicons":
        from moodmill.operators.lexicons import first_fault, lexicon_line_audit

        if args.strict and (line := first_fault(inp.lexicon_files)):
            raise SystemExit(f"{line.file}, line {line.line_no}: {line.reason}: {line.line!r}")
        lexicon_line_audit(inp.lexicon_files).write.mode("overwrite").parquet(f"{args.out}/set_aside")
        inp.lexicons.write.mode("overwrite").parquet(f"{args.out}/lexicons")
    elif args.cmd == "report":
        from moodmill.functions.time import utc_day
        from moodmill.operators import daily, stores
        from moodmill.operators.reports import sentiment_share
        from moodmill.streaming.rating import read_results

        stores.take_in_results(spark, f"{args.results}/results", f"{args.results}/daily")
        results = daily.read(spark, f"{args.results}/daily")
        if results is None:  # no arrival batch is complete yet
            results = read_results(spark, f"{args.results}/results").withColumn("day", utc_day("batch_start"))
        report = stores.sentiment_by_day(results).orderBy("day") if args.by_day else sentiment_share(results)
        report.show(10_000)
    elif args.cmd == "rate":
        from moodmill.operators.scoring import RATED_COLUMNS

        rated = inp.rated(args.rule).select(*RATED_COLUMNS)
        rated.write.mode("overwrite").parquet(args.out)
    elif args.cmd == "stream":
        from moodmill.session import checkpoint_root
        from moodmill.streaming.rating import rate_stream

        # A checkpoint belongs to its output: another one starts with all files anew.
        own = uuid.uuid5(uuid.NAMESPACE_URL, args.out.rstrip("/")).hex
        q = rate_stream(
            spark, args.landing, inp.lexicon_lookup, inp.stopwords, inp.tracks,
            f"{args.out}/results", f"{checkpoint_root(spark)}/moodmill/stream/{own}",
            json_path=f"{args.out}/json", glob=args.glob, trigger_seconds=args.trigger, withdrawn=args.withdrawn,
        )
        q.awaitTermination()
    elif args.cmd == "ingest":
        from moodmill.operators.accounts import listed
        from moodmill.sources.ingest import ingest

        withdrawn = listed(spark, args.withdrawn) if args.withdrawn else None
        print(ingest(spark, args.landing, args.table, glob=args.glob, withdrawn=withdrawn))
    elif args.cmd == "erase":
        from moodmill.operators.accounts import erase_accounts, withdraw

        ids = spark.read.text(args.accounts).selectExpr("try_cast(trim(value) as bigint) as author_id")
        print("newly withdrawn:", withdraw(spark, args.withdrawn, ids))
        daily = f"{args.results}/daily" if args.results else None
        print("rows erased:", erase_accounts(spark, args.withdrawn, args.posts, results=daily))
    return 0
