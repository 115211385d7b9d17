"""Fixtures for data directories with edge-case and empty text tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arrivalcast.sources.tables import get_table_path
from tests.llm.corpus import EDGE_CASE_TEXTS

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://net/",
    "HTTP://WWW.Example.NET/en/x?a=1&b=2#c",
    "http://example.net/EN/",
    "http://example.net",
    "http://example.net?next=http://a.org/fr/",
    "http://notexample.net/en/",
    "http://planet/en/",
    "http://user@example.com:80/de/",
    "ftp://É.İ.org/fr/\nmore#x/",
    "http://a.example.com/de/" + "x" * 50_000,
]


@pytest.fixture(scope="session")
def text_dirs(data_dir, tmp_path_factory):
    """Return directories for three variants of the shared tables: unchanged, with edge-case rows added, and empty."""
    edge_case_rows = {
        "documents": [
            {"doc_id": -i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "pages": [
            {"page_id": -i, "url": url} for i, url in enumerate(EDGE_CASE_URLS, 1)
        ],
        "labels": [
            {"doc_id": -1},
            {"doc_id": -2, "quality": 1},
            {"doc_id": 10**9, "quality": 0},
        ],
        "benchmark": [
            {"item_id": -1},
            {"text": ""},
            {"item_id": -2, "text": "too short to count"},
        ],
    }
    dirs = {
        kind: str(tmp_path_factory.mktemp(f"{kind}-texts")) for kind in ("odd", "empty")
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(get_table_path(data_dir, name))
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(extended_table, get_table_path(dirs["odd"], name))
        pq.write_table(table[:0], get_table_path(dirs["empty"], name))
    return dirs | {"shared": data_dir}
