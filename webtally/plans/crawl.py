"""Crawl listing and detail pages to build a catalog of titles and links."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from webtally.operators.catalog.entries import deduplicate_links
from webtally.operators.catalog.frontier import (
    LISTING_URL_MARKER,
    exclude_completed_levels,
    get_planned_pages,
)
from webtally.operators.catalog.listings import (
    filter_link_rows,
    parse_listings,
    row_handlers,
    skipped_pages,
)
from webtally.operators.catalog.request_log import (
    get_latest_outcomes,
    parse_latest_pages,
)
from webtally.operators.catalog.titles import resolve_titles, title_candidates
from webtally.operators.groups import lookup
from webtally.operators.waves import in_waves
from webtally.runtime import Workspace, materialize, run_concurrently
from webtally.schemas import BATCH_KEY, LEVEL_KEY, PAGE_KEY
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.pages import PageSource
from webtally.sources.tables import Table


def run_crawl(
    plan: DataFrame, page_source: PageSource, output_path: str, waves: int | None = None
) -> CrawlStore:
    """Crawl the planned levels not yet stored at `output_path` and return the crawl store.

    Failed and blocked listing pages are recorded in the skip ledger, and failed detail pages get the title `N/A`.
    Rerunning after an interruption resumes from the last checkpointed wave.
    """
    store = CrawlStore(plan.sparkSession, output_path)
    save_progress(plan, page_source, store, waves)
    finish_run(plan, store)
    return store


def save_progress(
    plan: DataFrame,
    page_source: PageSource,
    store: CrawlStore,
    waves: int | None = None,
    stop_after: int | None = None,
) -> None:
    """Crawl the page batches that are neither complete nor checkpointed, in `waves` with a checkpoint after each.

    The page source sets the default wave size. `stop_after` limits the number of waves processed by this call.
    """
    pending = get_planned_pages(exclude_completed_levels(plan, store.entries()))
    pending = pending.join(store.open_progress(), list(PAGE_KEY), "left_anti")
    run_id = store.open_run()
    page_source = page_source.for_run(store.run_tag(run_id))
    with Workspace(plan.sparkSession, "crawl") as workspace:
        for wave in islice(
            in_waves(
                pending, BATCH_KEY, workspace, page_source.listings_per_wave, waves
            ),
            stop_after,
        ):
            with Workspace(plan.sparkSession, "wave") as wave_workspace:
                records = with_titles(
                    wave_workspace.store(fetch_listings(wave, page_source)), page_source
                )
                store.progress.append(records.withColumn("run", lit(run_id)))
            store.progress.pack()


def finish_run(plan: DataFrame, store: CrawlStore) -> None:
    """Commit all of the open run's progress to the skip ledger and the catalog, in crawl order."""
    run_id = store.open_run()
    pending_levels = exclude_completed_levels(plan, store.entries()).select(*LEVEL_KEY)
    records = lookup(store.open_progress(), pending_levels, LEVEL_KEY, "left_semi")
    store.append_skips(skipped_pages(records), plan, run_id)
    store.catalog.append(
        deduplicate_catalog_records(records).orderBy("level", "site", "page", "pos"),
        store.run_tag(run_id),
    )
    run_concurrently(
        plan.sparkSession, store.export_ledger, store.drop_finished_progress
    )


def store_latest_pages(responses: DataFrame, output_path: str) -> DataFrame:
    """Write the `url` and `body` of every usable current page in a request log and return each URL's latest outcome."""
    pages = parse_latest_pages(responses, lambda body: body).withColumnRenamed(
        "found", "body"
    )
    Table(responses.sparkSession, output_path).replace(pages.dropna(subset="body"))
    return get_latest_outcomes(responses)


def fetch_listings(requests: DataFrame, page_source: PageSource) -> DataFrame:
    """Fetch and parse listing pages into one row per link, plus one row with a `reason` per page with no links."""
    return parse_listings(page_source.fetch(requests, row_handlers, LISTING_URL_MARKER))


def with_titles(df: DataFrame, page_source: PageSource) -> DataFrame:
    """Add the `title` of each row's `link`, fetching each distinct link only once."""
    requests = (
        filter_link_rows(df)
        .groupBy(col("link").alias("url"))
        .agg(F.min("site").alias("site"))
    )
    titles = resolve_titles(page_source.fetch(requests, title_candidates))
    return lookup(df, titles.selectExpr("url AS link", "title"), ["link"])


def crawl_pages(requests: DataFrame, page_source: PageSource) -> DataFrame:
    """Crawl listing pages and return their links with titles (including duplicates) and their failure records."""
    return with_titles(materialize(fetch_listings(requests, page_source)), page_source)


def deduplicate_catalog_records(records: DataFrame) -> DataFrame:
    """Return the first record for each link within each level."""
    return deduplicate_links(filter_link_rows(records), ["page", "pos"])
