"""Reference CSV queries using the stdlib reader. Each public method returns the rows of the same-named query."""

import csv
import io
import re
from collections import Counter, defaultdict

from tests.helpers import load
from webtally.schemas import NUMBER_COLUMNS, SESSION_COLUMNS

NULLS = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def read_records(content):
    """Yield the parsed cells and raw text of each CSV record."""
    lines = io.StringIO(content, newline="").readlines()
    reader, start = csv.reader(lines), 0
    for cells in reader:
        if cells:
            yield cells, "".join(lines[start : reader.line_num]).rstrip("\r\n")
        start = reader.line_num


def typed(cells):
    values = {name: cells.get(name) for name in SESSION_COLUMNS}
    return values | {
        name: float(values[name]) for name in NUMBER_COLUMNS if values[name] is not None
    }


def read_file(content):
    """Return the header, the valid rows (None if the file is rejected) and a (reason, raw text) pair per error."""
    (header, header_text), *records = list(read_records(content)) or [([], None)]
    if not {"productPrice", "country", "v2ProductName"} <= set(header):
        return header, None, [("missing_columns", header_text)]
    valid_rows, errors = [], []
    for record, raw_text in records:
        cells = {name: cell for name, cell in zip(header, record) if cell not in NULLS}
        if len(record) != len(header):
            errors.append(("bad_width", raw_text))
        elif any(not NUMBER.fullmatch(cells.get(name, "0")) for name in NUMBER_COLUMNS):
            errors.append(("bad_number", raw_text))
        else:
            valid_rows.append(typed(cells))
    return header, valid_rows, errors


class Exports:
    def __init__(self, data_dir):
        self._data_dir = data_dir
        files = sorted(
            load(data_dir, "session_exports"),
            key=lambda row: (row["delivered_at"], row["file_name"]),
        )
        self._files = {row["file_name"]: read_file(row["content"]) for row in files}

    def ingest_session_exports(self):
        return [
            (name, *row.values())
            for name, (_, valid_rows, _) in self._files.items()
            for row in valid_rows or []
        ]

    def find_resent_exports(self):
        first_seen = {}
        for file_index, (name, (_, valid_rows, _)) in enumerate(self._files.items()):
            sources = [
                first_seen.setdefault(tuple(row.values()), (file_index, name))
                for row in valid_rows or []
            ]
            if resent_rows := [
                row
                for row, source in zip(valid_rows or [], sources)
                if source[0] < file_index
            ]:
                revenue = sum(
                    row["totalTransactionRevenue"] or 0
                    for row in resent_rows
                    if row["productPrice"] != 0
                )
                yield name, len(valid_rows), len(resent_rows), float(revenue), min(
                    sources
                )[1]

    def quarantined_session_records(self):
        return [
            (name, *error)
            for name, (_, _, errors) in self._files.items()
            for error in errors
        ]

    def validate_session_exports(self):
        for name, (header, valid_rows, errors) in self._files.items():
            error_counts = Counter(reason for reason, _ in errors)
            counts = (
                [None] * 3
                if valid_rows is None
                else [
                    len(valid_rows),
                    error_counts["bad_width"],
                    error_counts["bad_number"],
                ]
            )
            yield name, valid_rows is not None, sorted(
                set(SESSION_COLUMNS) - set(header)
            ), *counts

    def upsert_session_visits(self):
        def group_by_visit(file_name, records):
            visits = defaultdict(list)
            for row in records:
                visits[row["fullVisitorId"], row["visitId"]].append(
                    (file_name, *row.values())
                )
            return visits

        hits_by_visit = group_by_visit(
            None, map(typed, load(self._data_dir, "session_hits"))
        )
        for name, (_, valid_rows, _) in self._files.items():
            hits_by_visit.update(
                {
                    key: hits
                    for key, hits in group_by_visit(name, valid_rows or []).items()
                    if None not in key
                }
            )
        return [row for hits in hits_by_visit.values() for row in hits]
