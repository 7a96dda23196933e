"""Helpers for small test corpora. All text, names, addresses and credentials are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, make_df

# Null, empty and blank texts, multibyte characters, non-delimiter whitespace, and one long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "É ü\xa0x 😀\x0by\x0cz\x1c \x00  ",
    "x" * 100_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """block shard score kept row start end value kind group tile digest host n_words
    n_tokens role bundle ids payload component_id item_id document places""".split()
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for a in _SYLLABLES for b in _SYLLABLES
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _VOCABULARY[int(len(_VOCABULARY) ** rng.random()) - 1] for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a `documents` DataFrame with up to three partitions and extra, conflicting columns."""
    docs_df = make_df(spark, SCHEMAS["documents"], rows).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over a corpus directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
