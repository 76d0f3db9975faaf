"""Page, title and site queries over the request and redirect logs."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.catalog import links, request_log, titles
from webtally.plans.crawl import store_latest_pages
from webtally.queries.catalog.inputs import REQUESTS_SQL, responses, saved_catalog
from webtally.runtime import create_scratch_folder
from webtally.sources.tables import read_table
from webtally.streaming.crawl import CrawlRuns, CurrentTitles, FetchHealth
from webtally.streaming.replay import replay


def fetch_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest usable page for each URL and return the outcome of its latest request."""
    return store_latest_pages(
        responses(spark, data_dir), create_scratch_folder(spark, "pages")
    )


FETCH_STORED_PAGES_SQL = f"""
SELECT url, fetch_id, count(*) OVER (PARTITION BY url) AS attempts, outcome,
    if(outcome = 'ok', length(body), NULL)::INT AS body_chars
FROM {REQUESTS_SQL} QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def extract_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four title candidates and the selected title for each fetched detail page."""
    titles_df = titles.extract_logged_titles(responses(spark, data_dir))
    return titles_df.select(
        "fetch_id", "url", *titles.TITLE_SELECTORS, "title"
    ).distinct()


def title_selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title selector coverage per site to detect layout changes that break extraction."""
    return titles.compute_selector_coverage(
        titles.extract_logged_titles(responses(spark, data_dir))
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title history of each detail page, with a validity interval per title."""
    return titles.build_title_history(
        titles.extract_logged_titles(responses(spark, data_dir))
    )


def stream_title_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each detail page's latest title from a stream of out-of-order responses."""
    return replay(
        CurrentTitles(spark, create_scratch_folder(spark, "titles")),
        responses(spark, data_dir),
    )


def block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive block pages per site, with their start and end times."""
    return request_log.find_block_episodes(responses(spark, data_dir))


BLOCK_EPISODES_SQL = f"""
SELECT site, arg_min(fetch_id, place) AS first_fetch_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS responses, last(following_at ORDER BY place) AS next_at
FROM (
    SELECT *, row_number() OVER in_site AS place, lead(fetched_at) OVER in_site AS following_at,
        row_number() OVER (PARTITION BY site, block ORDER BY fetched_at, fetch_id) AS place_in_kind
    FROM {REQUESTS_SQL} WINDOW in_site AS (PARTITION BY site ORDER BY fetched_at, fetch_id))
WHERE block GROUP BY site, place - place_in_kind HAVING count(*) >= 2
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, errors and blocks per site in ten-minute windows over the request log stream."""
    return replay(
        FetchHealth(spark, create_scratch_folder(spark, "fetch-health")),
        responses(spark, data_dir),
    )


STREAM_FETCH_HEALTH_SQL = f"""
SELECT site, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS requests,
    count(*) FILTER (outcome = 'transport_error') AS transport_errors,
    count(*) FILTER (outcome = 'http_error') AS http_errors, count(*) FILTER (outcome = 'no_body') AS no_body,
    count(*) FILTER (outcome = 'blocked') AS blocked, count(*) FILTER (outcome = 'ok') AS ok,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM {REQUESTS_SQL} GROUP BY ALL
"""


def stream_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the request log stream into crawl runs per site, with duration and usable response count."""
    return replay(
        CrawlRuns(spark, create_scratch_folder(spark, "crawl-runs")),
        responses(spark, data_dir),
    )


STREAM_CRAWL_RUNS_SQL = f"""
SELECT site, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS elapsed_seconds, count(*) AS requests,
    count(*) FILTER (outcome = 'ok') AS usable
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site ORDER BY fetched_at) AS run FROM (
        SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY site ORDER BY fetched_at) + INTERVAL 30 MINUTES
            AS opens
        FROM {REQUESTS_SQL}))
GROUP BY site, run
"""


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirected URL to its final target, identifying aliases, loops and chains over 20 hops."""
    return links.final_addresses(read_table(spark, data_dir, "redirect_hops"))


RESOLVE_REDIRECTS_SQL = """
WITH RECURSIVE hop AS (
    SELECT url, first(target ORDER BY seen_at DESC, target) AS target FROM redirect_hops
    WHERE target IS NOT NULL GROUP BY url),
walk AS (
    SELECT url, target, 1 AS hops FROM hop
    UNION ALL
    SELECT walk.url, hop.target, hops + 1 FROM walk JOIN hop ON hop.url = walk.target WHERE hops < 20)
SELECT url, if(hops IS NULL, 'too_many', 'resolved') AS outcome, ends.target AS final_url, hops
FROM hop LEFT JOIN (FROM walk WHERE target NOT IN (SELECT url FROM hop)) AS ends USING (url)
"""


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link depth of each page reachable from the saved catalog via links between detail pages."""
    return links.compute_link_depths(
        saved_catalog(spark, data_dir), responses(spark, data_dir)
    )
