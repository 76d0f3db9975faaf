"""Run webtally's jobs from the command line."""

import argparse
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.catalog.frontier import build_site_plan
from webtally.operators.catalog.reports import (
    build_run_report,
    build_state_report,
    summarise_title_quality,
)
from webtally.operators.sql import run_sql
from webtally.plans.catalog_upkeep import (
    merge_recovered_links,
    refresh_catalog,
    repair_catalog,
    retry_skips,
)
from webtally.plans.crawl import run_crawl
from webtally.plans.crawl_transfer import export_state, import_state
from webtally.plans.label_lists import LabelStore, score_list
from webtally.plans.labelling import (
    MAX_CONCURRENT_CALLS,
    run_backfill,
    run_labelling,
    run_remote_scoring,
)
from webtally.plans.session_report import run_session_report
from webtally.queries.index import discover_queries
from webtally.runtime import build_session
from webtally.sources.crawl_files import read_ledger_json, read_level_csv
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.http import HttpSession
from webtally.sources.pages import (
    POLITE,
    FetchPolicy,
    LivePages,
    LoggedPages,
    PageSource,
    ResumedPages,
)
from webtally.sources.scoring import HttpScorer
from webtally.streaming.crawl import CrawlRuns, CurrentTitles, FetchHealth
from webtally.streaming.labels import LabelledSentences, UnansweredSentences
from webtally.streaming.sessions import (
    ChannelLeaderboard,
    CleanExports,
    LongStayVisitors,
    RefundFlags,
)

STREAMS = {
    "channel-leaderboard": ChannelLeaderboard,
    "refund-flags": RefundFlags,
    "long-stay-visitors": LongStayVisitors,
    "current-titles": CurrentTitles,
    "fetch-health": FetchHealth,
    "crawl-runs": CrawlRuns,
    "labelled-sentences": LabelledSentences,
    "unanswered-sentences": UnansweredSentences,
}


def session_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load and clean a folder of session CSV files, and answer the channel, visitor and product questions."""
    return run_session_report(spark, args.deliveries, args.output).summary()


def watch_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load and clean session CSV files as they arrive in a folder, and list what was quarantined."""
    job = CleanExports(spark, args.output, args.deliveries)
    job.start(every=args.every).awaitTermination()
    return job.quarantine()


def crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Crawl the levels that the output folder doesn't hold yet, and report on all planned levels."""
    plan = _plan(spark, args)
    pages = _create_page_source(spark, args)
    if args.resume_log:
        pages = ResumedPages.for_plan(plan, spark.read.parquet(args.resume_log), pages)
    store = run_crawl(plan, pages, args.output, args.waves)
    return build_run_report(plan, store.entries(), store.skips()).orderBy(
        "site", "level"
    )


def retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Request a crawl's skipped pages again, and add the links found to its catalog."""
    store = CrawlStore(spark, args.output)
    pages = _create_page_source(spark, args)
    report = retry_skips(_plan(spark, args), pages, store)
    merge_recovered_links(pages, store)
    return report


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Crawl all planned levels anew, merge them into the stored catalog and tell what changed."""
    return refresh_catalog(
        _plan(spark, args),
        _create_page_source(spark, args),
        CrawlStore(spark, args.output),
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill the stored catalog's missing titles from a Parquet request log, and list the repaired entries."""
    return repair_catalog(
        spark.read.parquet(args.responses), CrawlStore(spark, args.output)
    ).filter("repaired")


def import_crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start an output folder from one site's finished levels and skip ledger, kept as loose files."""
    store = CrawlStore(spark, args.output)
    if store.catalog.exists():
        raise FileExistsError(f"{args.output} already holds a catalog")
    if args.ledger:
        store.import_ledgers(read_ledger_json(spark, args.ledger, args.site))
        store.export_ledger()
    levels = [
        read_level_csv(spark, path, args.site, int(level)) for level, path in args.level
    ]
    store.import_catalog(reduce(DataFrame.union, levels))
    return summarise_title_quality(store.entries())


def import_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start an output folder from a folder of many sites' final files, partial files and skip ledgers."""
    return summarise_title_quality(
        import_state(spark, args.files, args.output).entries()
    )


def export_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a crawl's state to a new folder of CSV and JSON files, and describe each level in it."""
    files = export_state(spark, CrawlStore(spark, args.output), args.files)
    return build_state_report(files.final(), files.partial(), files.ledgers()).orderBy(
        "site", "level"
    )


def label(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label sentences, inside Spark or through a scoring service."""
    sentences = args.text or spark.read.parquet(args.table)
    if args.service:
        return run_remote_scoring(
            spark, sentences, HttpScorer(args.service), args.output, args.in_flight
        )
    return run_labelling(spark, sentences, args.output)


def label_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score one more list into a label store, sending the service only the texts that have no label yet."""
    sentences = args.text or spark.read.parquet(args.table)
    return score_list(
        sentences,
        HttpScorer(args.service),
        LabelStore(spark, args.output),
        args.name,
        args.in_flight,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label the sentences for which the log of service calls holds no success."""
    return run_backfill(
        spark.read.parquet(args.sentences), spark.read.parquet(args.calls), args.output
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from Parquet files that arrive in folders."""
    job = STREAMS[args.job](spark, args.output)
    inputs = [
        spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
        for path in args.inputs
    ]
    job.start(*inputs, every=args.every).awaitTermination()
    return job.read()


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over Parquet tables given by name."""
    return run_sql(
        spark,
        args.statement,
        {name: spark.read.parquet(path) for name, path in args.table},
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.plan)
        if args.plan
        else build_site_plan(spark, args.site, args.pages)
    )


def _create_page_source(spark: SparkSession, args: argparse.Namespace) -> PageSource:
    if args.responses:
        return LoggedPages(spark.read.parquet(args.responses))
    transport = HttpSession(dict(args.header or []))
    return LivePages(
        spark,
        f"{args.output}/responses",
        transport,
        FetchPolicy(in_flight=args.in_flight),
    )


def _add_crawl_options(parser: argparse.ArgumentParser) -> None:
    what = parser.add_mutually_exclusive_group(required=True)
    what.add_argument("--plan", help="Parquet table of site, level and max_page")
    what.add_argument(
        "--site", help="base URL of a single site, without a closing slash"
    )
    parser.add_argument(
        "--pages",
        type=int,
        nargs="+",
        help="with --site: the page counts of levels 1, 2, ...",
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--responses", help="take the pages from this Parquet request log"
    )
    source.add_argument(
        "--live", action="store_true", help="request the pages from the web"
    )
    parser.add_argument(
        "--in-flight", type=int, default=POLITE.in_flight, help="live requests at once"
    )
    parser.add_argument("--header", nargs=2, action="append", metavar=("NAME", "VALUE"))


def _add_sentence_options(parser: argparse.ArgumentParser) -> None:
    texts = parser.add_mutually_exclusive_group(required=True)
    texts.add_argument("--table", help="Parquet table of sentence_id and text")
    texts.add_argument("--text", nargs="+", help="the sentences themselves")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands; each command's function is stored as `run`."""
    parser = argparse.ArgumentParser(prog="webtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *positional: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positional:
            command.add_argument(name)
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        return command

    interval = {
        "metavar": "INTERVAL",
        "help": "such as '1 minute'; without it, catch up and stop",
    }
    add(session_report, "deliveries", "output")
    add(watch_exports, "deliveries", "output").add_argument("--every", **interval)

    command = add(crawl, "output")
    _add_crawl_options(command)
    command.add_argument(
        "--waves",
        type=int,
        help="how many times progress is saved; by default, by its size",
    )
    command.add_argument(
        "--resume-log",
        help="with --live: a Parquet request log whose urls aren't requested again",
    )
    _add_crawl_options(add(retry, "output"))
    _add_crawl_options(add(refresh, "output"))
    add(repair, "output", "responses")

    command = add(import_crawl, "output", "site")
    command.add_argument(
        "--level", nargs=2, action="append", required=True, metavar=("LEVEL", "CSV")
    )
    command.add_argument("--ledger", metavar="JSON")
    add(import_folder, "output", "files")
    add(export_folder, "output", "files")

    command = add(label, "output")
    _add_sentence_options(command)
    command.add_argument(
        "--service", metavar="URL", help="get the labels from this scoring service"
    )
    command.add_argument(
        "--in-flight",
        type=int,
        default=MAX_CONCURRENT_CALLS,
        help="calls to the service at once",
    )
    add(backfill, "output", "sentences", "calls")

    command = add(label_list, "output", "service")
    _add_sentence_options(command)
    command.add_argument(
        "--name",
        default="",
        help="a finished list of this name and content is only read back",
    )
    command.add_argument(
        "--in-flight", type=int, default=1, help="calls to the service at once"
    )

    command = add(stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("output")
    command.add_argument("inputs", nargs="+")
    command.add_argument("--every", **interval)

    add(sql, "statement").add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH")
    )

    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print the start of its result and the time it took."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    if "pages" in args and bool(args.site) != bool(args.pages):
        parser.error("--site and --pages go together")
    if "resume_log" in args and args.resume_log and not args.live:
        parser.error("--resume-log goes with --live")
    spark, started = build_session(), time.monotonic()
    result = args.run(spark, args)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=False)
    print(f"Finished in {timedelta(seconds=round(time.monotonic() - started))}")
