"""Streaming views of the page request log. Response bodies are processed map-side and never enter the state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from webtally.operators.catalog.request_log import (
    build_activity_spans,
    aggregate_health_windows,
    merge_spans,
    classify_requests,
)
from webtally.operators.catalog.titles import extract_logged_titles
from webtally.operators.groups import latest_per_group, lookup
from webtally.runtime import Workspace
from webtally.schemas import FETCH_ORDER
from webtally.sources.folds import keep_latest_row
from webtally.streaming.job import TableJob
from webtally.streaming.redelivery import deduplicate_by_key


def _deduplicate_requests(responses: DataFrame) -> DataFrame:
    return deduplicate_by_key(classify_requests(responses), "fetch_id")


class CurrentTitles(TableJob):
    """Maintains each detail page's title from its latest usable response."""

    def transform(self, responses: DataFrame) -> DataFrame:
        """Extract titles from incoming detail pages."""
        return extract_logged_titles(responses).select(
            "url", "fetch_id", "fetched_at", "title"
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Upsert the batch's latest title for each URL."""
        self.table.merge(latest_per_group(batch_df, ["url"], FETCH_ORDER), tag)

    def fold(self, changes: DataFrame) -> DataFrame:
        """Keep the latest row per URL by fetch time, so late-arriving responses never overwrite newer ones."""
        return keep_latest_row(["url"], FETCH_ORDER)(changes)


class FetchHealth(TableJob):
    """Counts successful, failed and blocked requests per site in ten-minute windows."""

    output_mode = "update"

    def transform(self, responses: DataFrame) -> DataFrame:
        """Aggregate deduplicated requests, emitting the windows updated by each batch."""
        return aggregate_health_windows(_deduplicate_requests(responses))

    def fold(self, changes: DataFrame) -> DataFrame:
        """Keep the latest metrics for each site and window."""
        return keep_latest_row(["site", "window_start"])(changes)


class CrawlRuns(TableJob):
    """Sessionizes each site's requests into crawl runs, starting a new run after a gap of more than 30 minutes.

    Spark's session windows would send all of a site's requests to one task and drop late data. Instead, each
    batch is pre-aggregated into short spans, which are then merged with the site's existing runs.
    """

    def transform(self, responses: DataFrame) -> DataFrame:
        """Classify and deduplicate incoming requests."""
        return _deduplicate_requests(responses)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Upsert the runs changed by the batch, and write tombstones for those merged into an earlier run."""
        with Workspace(batch_df.sparkSession, "batch") as workspace:
            spans = workspace.store(build_activity_spans(batch_df))
            stored = self.runs_near(spans) if self.table.exists() else spans.limit(0)
            before = stored.selectExpr(
                "site",
                "started_at",
                "requests AS requests_before",
                "ended_at AS ended_before",
            )
            runs = merge_spans(stored.unionByName(spans)).join(
                before, ["site", "started_at"], "full"
            )
            changes = runs.filter(
                "requests IS DISTINCT FROM requests_before"
            ).selectExpr(
                *spans.columns,
                "requests IS NULL AS superseded",
                "date(coalesce(ended_at, ended_before)) AS last_day"
            )
            self.table.merge(changes, tag)

    def runs_near(self, spans: DataFrame) -> DataFrame:
        """Read stored runs that could merge with `spans`, pruning older files and other sites before the fold."""
        cutoff_date = spans.agg(date_sub(F.min("started_at").cast("date"), 1)).first()[
            0
        ]

        # A run's `last_day` never decreases, so if any version passes this filter, the latest one does too.
        def filter_relevant_changes(changes: DataFrame) -> DataFrame:
            recent_changes = changes.filter(col("last_day") >= lit(cutoff_date))
            return lookup(
                recent_changes, spans.select("site").distinct(), ["site"], "left_semi"
            )

        return self.table.read(filter_relevant_changes).select(spans.columns)

    def fold(self, changes: DataFrame) -> DataFrame:
        """Keep the latest version of each run, keyed by site and start time, and drop superseded runs."""
        return (
            keep_latest_row(["site", "started_at"])(changes)
            .filter("NOT superseded")
            .sortWithinPartitions("last_day")
        )

    def read(self) -> DataFrame:
        """Return the current runs, including those still in progress."""
        elapsed = "double(CAST(CAST(ended_at - started_at AS INTERVAL SECOND) AS DECIMAL(20, 6))) AS elapsed_seconds"
        return self.table.read().selectExpr(
            "site", "started_at", "ended_at", elapsed, "requests", "usable"
        )
