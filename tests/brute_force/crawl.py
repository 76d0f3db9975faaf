"""Reference implementations of the crawl queries. Each public method returns the rows of the same-named query."""

import json
from collections import Counter, defaultdict
from functools import cached_property
from itertools import groupby

from tests.brute_force import pages
from tests.helpers import load


def usable(response):
    body = response["body"]
    is_success = response["status"] in range(200, 300) and body is not None
    return (
        is_success and "Access Denied" not in body and "Robot or Virus Scan" not in body
    )


def read_ledger(content):
    """Parse a skip ledger into a mapping of level to skipped pages, or return None if it is invalid."""

    def is_int32(value):
        return type(value) is int and -(2**31) <= value < 2**31

    try:
        levels = json.loads(content)
    except ValueError:
        return None
    is_valid = isinstance(levels, dict) and all(
        key.isascii()
        and key.isdigit()
        and is_int32(int(key))
        and isinstance(value, list)
        and all(map(is_int32, value))
        for key, value in levels.items()
    )
    return levels if is_valid else None


class Crawl:
    def __init__(self, data_dir):
        unique_responses = {
            row["fetch_id"]: row for row in load(data_dir, "page_responses")
        }.values()
        self._log = sorted(
            unique_responses, key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
        self._web = {
            row["url"]: row["body"] if usable(row) else None for row in self._log
        }
        self._plan = {
            (row["site"], row["level"]): row["max_page"]
            for row in load(data_dir, "crawl_plan")
        }
        self._saved = {
            (r["site"], r["level"], r["link"]): r["title"]
            for r in load(data_dir, "saved_catalog")
        }
        self._partial = Counter(
            (row["site"], row["level"]) for row in load(data_dir, "catalog_progress")
        )
        self._complete = {key[:2] for key in self._saved}
        self._ledgers = {
            row["site"]: read_ledger(row["content"])
            for row in load(data_dir, "skip_ledgers")
        }

    @cached_property
    def _details(self):
        responses = [
            row
            for row in self._log
            if usable(row) and "/encyclopedia?" not in row["url"]
        ]
        return [
            row
            | dict(
                zip(("source", "title"), pages.resolve_title_with_source(row["body"]))
            )
            for row in responses
        ]

    @cached_property
    def _listings(self):
        """Map each planned page to its (position, link) pairs and the skip reason to report if it has none."""
        listings = {}
        for (site, level), max_page in self._plan.items():
            for page in range(1, max_page + 1):
                body = self._web.get(
                    f"{site}/encyclopedia?type=ips&risk={level}&page={page}"
                )
                handlers = pages.extract_onclick_handlers(body or "")
                links = [
                    (pos, site + handler.split("'")[1])
                    for pos, handler in enumerate(handlers, 1)
                    if "'" in handler
                ]
                reason = (
                    "fetch_failed"
                    if body is None
                    else "no_links" if handlers else "no_rows"
                )
                listings[site, level, page] = links, reason
        return listings

    @cached_property
    def _fresh(self):
        links = self.extract_listing_links()
        return {
            (site, level, link): pages.title(self._web.get(link))
            for site, level, _, _, link in links
        }

    def extract_listing_links(self):
        return [
            (*key, *link)
            for key, (links, _) in self._listings.items()
            for link in links
        ]

    def classify_skipped_pages(self):
        return [
            (*key, reason)
            for key, (links, reason) in self._listings.items()
            if not links
        ]

    def union_page_results(self):
        return [
            (*row, self._fresh[row[0], row[1], row[4]])
            for row in self.extract_listing_links()
        ]

    def build_catalog(self):
        return [(*key, title) for key, title in self._fresh.items()]

    def resume_catalog(self):
        crawled_rows = [
            (*row, "crawled")
            for row in self.build_catalog()
            if row[:2] not in self._complete
        ]
        return [
            (*key, title, "saved") for key, title in self._saved.items()
        ] + crawled_rows

    def import_crawl_state(self):
        saved_counts = Counter(key[:2] for key in self._saved)
        skipped_by_level = {}
        for site, levels in self._ledgers.items():
            skipped_by_level |= {
                (site, int(level)): skipped_pages
                for level, skipped_pages in (levels or {}).items()
            }
        for key in {*saved_counts, *self._partial, *skipped_by_level}:
            state = (
                "complete"
                if saved_counts[key]
                else "partial" if self._partial[key] else "no_output"
            )
            yield *key, state, saved_counts[key], self._partial[
                key
            ], skipped_by_level.get(key)

    def checkpoint_catalog_batches(self):
        for (site, level), max_page in self._plan.items():
            running_total = 0
            for start in range(1, max_page + 1, 10):
                end = min(start + 9, max_page)
                links_per_page = [
                    self._listings[site, level, page][0]
                    for page in range(start, end + 1)
                ]
                titles = [
                    self._fresh[site, level, link]
                    for links in links_per_page
                    for _, link in links
                ]
                running_total += len(titles)
                yield site, level, start, end, len(titles), titles.count(
                    "N/A"
                ), links_per_page.count([]), running_total

    def load_skip_ledger(self):
        for site, levels in self._ledgers.items():
            for level, skipped_pages in (levels or {}).items():
                yield from (
                    (site, int(level), *entry) for entry in enumerate(skipped_pages, 1)
                )

    def malformed_skip_ledgers(self):
        return [(site,) for site, levels in self._ledgers.items() if levels is None]

    def skipped_page_total(self):
        return Counter(entry[0] for entry in self.load_skip_ledger()).items()

    def skipped_page_ranges(self):
        skip_counts = Counter(
            (site, level, page) for site, level, _, page in self.load_skip_ledger()
        )
        for site, level, first_page in skip_counts:
            if (site, level, first_page - 1) not in skip_counts:
                last_page = first_page
                while (site, level, last_page + 1) in skip_counts:
                    last_page += 1
                total = sum(
                    skip_counts[site, level, page]
                    for page in range(first_page, last_page + 1)
                )
                yield site, level, first_page, last_page, last_page - first_page + 1, total

    def merge_skip_ledger(self):
        saved_skips = defaultdict(list)
        new_skips = defaultdict(list)
        for site, level, _, page in self.load_skip_ledger():
            saved_skips[site, level].append(page)
        for site, level, page, _ in self.classify_skipped_pages():
            if (site, level) not in self._complete:
                new_skips[site, level].append(page)
        level_keys = {*self._plan, *saved_skips}
        return [
            (
                *key,
                sorted(saved_skips[key] + new_skips[key]),
                len(saved_skips[key]),
                len(new_skips[key]),
            )
            for key in level_keys
        ]

    def crawl_run_report(self):
        catalog = self.resume_catalog()
        ledger = self.merge_skip_ledger()
        for key in self._plan:
            titles = [row[3] for row in catalog if row[:2] == key]
            missing_pct = titles.count("N/A") / len(titles) * 100 if titles else 0.0
            skip_counts = [
                sum(len(row[2]) for row in ledger if row[:key_len] == key[:key_len])
                for key_len in (2, 1)
            ]
            yield *key, len(titles), titles.count("N/A"), missing_pct, *skip_counts

    def retry_skipped_pages(self):
        for key, skip_count in Counter(
            (site, level, page) for site, level, _, page in self.load_skip_ledger()
        ).items():
            numbered_links, reason = self._listings.get(key, ([], "unplanned"))
            links = {link for _, link in numbered_links}
            new_links = [link for link in links if (*key[:2], link) not in self._saved]
            yield *key, skip_count, "recovered" if links else reason, len(links), len(
                new_links
            )

    def upsert_catalog(self):
        for key in {*self._saved, *self._fresh}:
            old_title = self._saved.get(key)
            new_title = self._fresh.get(key)
            if old_title is None:
                yield *key, new_title, None, "added"
            elif new_title in (None, old_title, "N/A"):
                yield *key, old_title, old_title, (
                    "not_seen" if new_title is None else "unchanged"
                )
            else:
                yield *key, new_title, old_title, "retitled"

    def repair_missing_titles(self):
        titles_by_url = {
            row["url"]: row["title"]
            for row in self._details
            if row["title"] not in ("", "N/A")
        }
        for key, title in self._saved.items():
            is_repaired = title == "N/A" and key[2] in titles_by_url
            yield *key, titles_by_url[key[2]] if is_repaired else title, is_repaired

    def extract_page_titles(self):
        return [
            (
                r["fetch_id"],
                r["url"],
                *pages.extract_title_candidates(r["body"]),
                r["title"],
            )
            for r in self._details
        ]

    def title_selector_coverage(self):
        site_counts = Counter(row["site"] for row in self._details)
        titles_by_source = defaultdict(list)
        for row in self._details:
            titles_by_source[row["site"], row["source"]].append(row["title"])
        return [
            (*key, len(titles), titles.count(""), len(titles) / site_counts[key[0]])
            for key, titles in titles_by_source.items()
        ]

    def title_history(self):
        titled_rows = sorted(
            (row for row in self._details if row["title"] != "N/A"),
            key=lambda row: row["url"],
        )
        for url, fetches in groupby(titled_rows, lambda row: row["url"]):
            runs = [list(run) for _, run in groupby(fetches, lambda row: row["title"])]
            start_times = [run[0]["fetched_at"] for run in runs] + [None]
            for i, run in enumerate(runs):
                yield url, i + 1, run[0]["title"], start_times[i], start_times[
                    i + 1
                ], len(run)

    def stream_title_upsert(self):
        latest_by_url = {row["url"]: row for row in self._details}
        return [
            (url, row["fetch_id"], row["fetched_at"], row["title"])
            for url, row in latest_by_url.items()
        ]

    def crawl_link_depth(self):
        latest_by_url = {row["url"]: row for row in self._log if usable(row)}
        depths = {link: 0 for _, _, link in self._saved}
        queue = list(depths)
        for url in queue:
            for path in (
                pages.anchors(latest_by_url[url]["body"])
                if url in latest_by_url
                else []
            ):
                target = latest_by_url[url]["site"] + path
                if path.startswith("/encyclopedia/ips/") and target not in depths:
                    depths[target] = depths[url] + 1
                    queue.append(target)
        return [(url, depth, url in latest_by_url) for url, depth in depths.items()]
