"""Tests for importing and exporting crawl state. The sites and their truncated ledgers are synthetic."""

import json

import pytest

from tests.helpers import Stop, assert_rows_equal, crash_on_write, rows
from webtally.operators.catalog.reports import build_state_report
from webtally.plans.crawl_transfer import export_state, import_state

FILES = {
    "final/level=1/a.csv": 'site,title,link\ns," Say ""hi"",\r\n\\ ",s/1\ns,,s/2\n',
    "partial/level=1/a.csv": "site,line_no,title,link\ns,1,Old,s/1\n",
    "partial/level=2/a.csv": "site,line_no,title,link\ns,1,N/A,s/3\ns,2,New,s/3\n",
    "ledgers/a.json": '{"site": "s", "skipped": {"2": [7, 3, 7], "3": []}}\n'
    '{"site": "blank", "skipped": {}}\n{"site": "cut", "skipped": "{\\"1\\": ["}\n',
}
STATE = [
    ("s", 1, "complete", 2, 1, None),
    ("s", 2, "partial", 0, 2, [7, 3, 7]),
    ("s", 3, "no_output", 0, 0, []),
]


def write_files(base_dir, files):
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


def test_interrupted_and_rerun_import_preserves_state_across_two_round_trips(
    spark, tmp_path, folder, monkeypatch
):
    source_dir = write_files(tmp_path / "earlier", FILES)
    crash_on_write(monkeypatch, 3)
    with pytest.raises(Stop):
        import_state(spark, source_dir, folder)
    import_state(spark, source_dir, folder)
    store = import_state(spark, source_dir, folder)
    assert rows(store.malformed_ledgers.read()) == [("cut", '{"1": [')]
    for round_trip in ("first", "second"):
        exported = export_state(spark, store, f"{tmp_path}/{round_trip}")
        assert_rows_equal(
            build_state_report(
                exported.final(), exported.partial(), exported.ledgers()
            ),
            STATE,
        )
        assert_rows_equal(
            exported.final(),
            [("s", ' Say "hi",\r\n\\ ', "s/1", 1), ("s", "", "s/2", 1)],
        )
        ledgers = {
            site: json.loads(content) for site, content in rows(exported.ledgers())
        }
        assert ledgers == {"s": {"2": [7, 3, 7], "3": []}, "blank": {}}
        store = import_state(
            spark, f"{tmp_path}/{round_trip}", f"{tmp_path}/{round_trip}-store"
        )


def test_import_accepts_partial_source_but_rejects_second_or_missing_source(
    spark, tmp_path, folder
):
    ledgers_only_dir = write_files(
        tmp_path / "ledgers", {"ledgers/a.json": FILES["ledgers/a.json"]}
    )
    assert rows(import_state(spark, ledgers_only_dir, folder).entries()) == []
    with pytest.raises(FileExistsError):
        import_state(spark, write_files(tmp_path / "other", FILES), folder)
    with pytest.raises(FileNotFoundError):
        import_state(spark, f"{tmp_path}/missing", folder)


def test_import_rejects_reordered_columns(spark, tmp_path, folder):
    source_dir = write_files(
        tmp_path / "swapped", {"final/level=1/a.csv": "site,link,title\ns,s/1,Title\n"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        import_state(spark, source_dir, folder)
