"""Small corpora for testing the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq

from arrivalcast.sources.tables import create_stats_table, get_table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "  padded \r\n lines\n\n",
    "É é ß İ ǅ     \x85 \x1f",
    "日本語のテキスト 😀😀 ▁marked▁ \x00 �",
    "<s> </s> <unk> <0x41> \\ ' \" ` %s",
    "a" * 5000,
    "again " * 400,
]

_COMMON_WORDS = "the of and to a in is that for with".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu yar zen".split()
_RARE_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_VOCABULARY = _COMMON_WORDS + random.Random(0).sample(_RARE_WORDS, len(_RARE_WORDS))
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)


def words(seed: int, count: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def prose(seed: int, count: int = 120) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with rare words."""
    tokens, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = rng.choice(_RARE_WORDS)
    return " ".join(tokens)


def make_documents_df(spark, texts: Iterable[str | None]):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(spark, rows: Iterable[Sequence]):
    return create_stats_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs_df, *extra_names: str):
    """Add columns whose names collide with those the operators use internally."""
    default_names = (
        "id key label size count score position word row hash kept meta.lang".split()
    )
    return docs_df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in dict.fromkeys([*default_names, *extra_names])
        ),
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def query_duckdb(statement: str, data_dir: str, *table_names: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the named tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.register(name, pq.read_table(get_table_path(data_dir, name)))
        return connection.sql(statement).fetchall()
