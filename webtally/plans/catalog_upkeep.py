"""Maintenance jobs for a stored catalog: retry skipped pages, repair titles and refresh entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from webtally.operators.catalog.entries import upsert_catalog, repair_titles
from webtally.operators.catalog.frontier import (
    get_distinct_levels,
    listing_url,
    get_planned_pages,
)
from webtally.operators.catalog.ledger import times_skipped
from webtally.operators.groups import lookup
from webtally.plans.crawl import (
    deduplicate_catalog_records,
    crawl_pages,
    fetch_listings,
    with_titles,
)
from webtally.runtime import materialize
from webtally.schemas import ENTRY_KEY, LEVEL_KEY, PAGE_KEY
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.pages import PageSource


def retry_skips(
    plan: DataFrame, page_source: PageSource, store: CrawlStore
) -> DataFrame:
    """Retry the planned pages in the skip ledger and return an outcome for every ledger page.

    Links missing from the catalog are appended to the store's recovered links before their pages are removed
    from the ledger, so an interruption between the two steps loses no data.
    """
    is_planned = col("page").between(1, col("max_page"))
    skipped = materialize(lookup(times_skipped(store.skips()), plan, LEVEL_KEY))
    listings = fetch_listings(
        skipped.filter(is_planned).select(*PAGE_KEY, listing_url()), page_source
    )
    existing_keys = store.entries().select(*ENTRY_KEY, lit(True).alias("known"))
    fetched = materialize(
        lookup(listings.drop("pos").distinct(), existing_keys, ENTRY_KEY)
    )
    is_new = col("link").isNotNull() & col("known").isNull()

    new_links = fetched.filter(is_new).select(*ENTRY_KEY).distinct()
    store.recovered.append(
        new_links.join(store.recovered.read(), list(ENTRY_KEY), "left_anti")
    )
    outcomes = fetched.groupBy(
        *PAGE_KEY, coalesce("reason", lit("recovered")).alias("outcome")
    ).agg(count("link").alias("links"), count_if(is_new).alias("new_links"))
    store.remove_skips(outcomes.filter("outcome = 'recovered'"), plan)
    store.export_ledger()
    report = skipped.select(*PAGE_KEY, "times_skipped").join(
        outcomes, list(PAGE_KEY), "left"
    )
    return report.fillna({"outcome": "unplanned", "links": 0, "new_links": 0})


def merge_recovered_links(page_source: PageSource, store: CrawlStore) -> None:
    """Fetch titles for the recovered links of completed levels and append them to the catalog.

    Links of other levels are left to the next crawl, because adding them would make their level look complete.
    """
    entries = store.entries()
    links = lookup(
        store.recovered.read(), get_distinct_levels(entries), LEVEL_KEY, "left_semi"
    )
    store.catalog.append(
        with_titles(
            materialize(links.join(entries, list(ENTRY_KEY), "left_anti")), page_source
        )
    )


def repair_catalog(responses: DataFrame, store: CrawlStore) -> DataFrame:
    """Backfill the stored catalog's missing titles from a request log and return its entries with a `repaired` flag."""
    repaired = materialize(repair_titles(store.entries(), responses))
    store.catalog.replace(repaired)
    return repaired


def refresh_catalog(
    plan: DataFrame, page_source: PageSource, store: CrawlStore
) -> DataFrame:
    """Recrawl all planned levels, upsert them into the stored catalog and return each entry's change type."""
    updates = deduplicate_catalog_records(
        crawl_pages(get_planned_pages(plan), page_source)
    )
    merged = materialize(upsert_catalog(store.entries(), updates))
    store.catalog.replace(merged)
    return merged
