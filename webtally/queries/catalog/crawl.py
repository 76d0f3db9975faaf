"""Queries for full crawls, resumed crawls and individual stages, replaying the request log instead of fetching live."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.catalog.frontier import (
    build_frontier,
    get_distinct_levels,
    exclude_completed_levels,
    get_planned_pages,
)
from webtally.operators.catalog.ledger import parse_ledgers
from webtally.operators.catalog.listings import filter_link_rows, skipped_pages
from webtally.operators.catalog.reports import (
    build_batch_report,
    build_run_report,
    build_state_report,
)
from webtally.plans.crawl import (
    deduplicate_catalog_records,
    crawl_pages,
    fetch_listings,
    run_crawl,
    save_progress,
)
from webtally.plans.crawl_transfer import export_state, import_state
from webtally.queries.catalog.inputs import (
    crawl_plan,
    read_logged_pages,
    saved_catalog,
    read_saved_ledgers,
)
from webtally.runtime import materialize, run_concurrently, create_scratch_folder
from webtally.schemas import PAGE_KEY
from webtally.sources.crawl_files import CrawlFiles
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.tables import read_table


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every planned level from scratch, and return the catalog as read back from its CSV files."""
    output_path = create_scratch_folder(spark, "crawl")
    return run_crawl(
        crawl_plan(spark, data_dir), read_logged_pages(spark, data_dir), output_path
    ).entries()


def resume_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a previous crawl's state and crawl only its incomplete levels."""
    output_path = create_scratch_folder(spark, "crawl")
    store = CrawlStore(spark, output_path)
    run_concurrently(
        spark,
        lambda: store.import_catalog(saved_catalog(spark, data_dir)),
        lambda: store.import_ledgers(read_saved_ledgers(spark, data_dir)),
        lambda: store.import_progress(read_table(spark, data_dir, "catalog_progress")),
    )
    return run_crawl(
        crawl_plan(spark, data_dir), read_logged_pages(spark, data_dir), output_path
    ).entries_with_origin()


def import_crawl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a previous crawl's files without a plan, re-export them and summarise each exported level."""
    scratch_path = create_scratch_folder(spark, "transfer")
    CrawlFiles(spark, f"{scratch_path}/earlier").write(
        saved_catalog(spark, data_dir),
        read_table(spark, data_dir, "catalog_progress"),
        read_saved_ledgers(spark, data_dir).withColumnRenamed("content", "skipped"),
    )
    store = import_state(spark, f"{scratch_path}/earlier", f"{scratch_path}/store")
    exported = export_state(spark, store, f"{scratch_path}/exported")
    return build_state_report(exported.final(), exported.partial(), exported.ledgers())


def checkpoint_catalog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a crawl after one wave, resume it from the checkpoint and report on every checkpointed batch."""
    plan = crawl_plan(spark, data_dir)
    page_source = read_logged_pages(spark, data_dir)
    output_path = create_scratch_folder(spark, "crawl")
    save_progress(
        plan, page_source, CrawlStore(spark, output_path), waves=2, stop_after=1
    )
    resumed_store = CrawlStore(spark, output_path)
    save_progress(plan, page_source, resumed_store)
    return build_batch_report(resumed_store.open_progress())


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a resumed crawl's final counts of entries, missing titles and skipped pages per planned level."""
    plan = crawl_plan(spark, data_dir)
    saved = saved_catalog(spark, data_dir)
    records = materialize(
        crawl_pages(
            get_planned_pages(exclude_completed_levels(plan, saved)),
            read_logged_pages(spark, data_dir),
        )
    )
    catalog = saved.unionByName(
        deduplicate_catalog_records(records).select(saved.columns)
    )
    ledger = parse_ledgers(read_saved_ledgers(spark, data_dir)).select(*PAGE_KEY)
    return build_run_report(
        plan, catalog, ledger.union(skipped_pages(records).select(*PAGE_KEY))
    )


def completed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels completed by the previous crawl, which a resumed crawl skips."""
    return get_distinct_levels(saved_catalog(spark, data_dir))


COMPLETED_LEVELS_SQL = "SELECT DISTINCT site, level FROM saved_catalog"


def pending_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned levels that a resumed crawl still has to process."""
    return exclude_completed_levels(
        crawl_plan(spark, data_dir), saved_catalog(spark, data_dir)
    )


PENDING_LEVELS_SQL = (
    "SELECT * FROM crawl_plan ANTI JOIN saved_catalog USING (site, level)"
)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every planned listing page with its URL and batch, flagged if a resumed crawl must still fetch it."""
    return build_frontier(crawl_plan(spark, data_dir), saved_catalog(spark, data_dir))


CRAWL_FRONTIER_SQL = """
SELECT site, level, page, site || '/encyclopedia?type=ips&risk=' || level || '&page=' || page AS url,
    (page - 1) // 10 * 10 + 1 AS start_page, least(start_page + 9, max_page) AS end_page,
    NOT EXISTS (FROM saved_catalog AS s WHERE s.site = p.site AND s.level = p.level) AS pending
FROM (SELECT *, unnest(generate_series(1, max_page))::INT AS page FROM crawl_plan) AS p
"""


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detail links from every planned listing page, in page order."""
    return filter_link_rows(
        fetch_listings(
            get_planned_pages(crawl_plan(spark, data_dir)),
            read_logged_pages(spark, data_dir),
        )
    )


def classify_skipped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned listing pages that yield no links, with the skip reason."""
    return skipped_pages(
        fetch_listings(
            get_planned_pages(crawl_plan(spark, data_dir)),
            read_logged_pages(spark, data_dir),
        )
    )


def union_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links and titles of all planned pages before deduplication, to trace entries to their source pages."""
    return filter_link_rows(
        crawl_pages(
            get_planned_pages(crawl_plan(spark, data_dir)),
            read_logged_pages(spark, data_dir),
        )
    )
