"""Small test corpora. All text, including insults and corrupted content, is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from vouchbook.definitions import build_definition_sql

Rows = Mapping[int, str | None] | Iterable[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a a a a",
    "no break   em\x1cspace \x00 nul \x85 next",
    "É é İ ǅ 中文 文本 🛵🛵 é ́",
    "1 2 3 !!! ### <|endoftext|> it's",
    "same line\nsame line\r\n\n \nsame line\n",
    "x" * 3000,
]


def generate_text(
    seed: int, num_words: int = 80, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words, so that texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Return the text with ``prefix`` prepended to the words at the given positions."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = prefix + words[pos]
    return " ".join(words)


def generate_corpus(seed: int, num_docs: int) -> dict[int, str | None]:
    """Generate edge cases and texts of shared, periodic and unique fragments, with random ids."""
    rng = random.Random(seed)
    shared_texts = [
        generate_text(-1, 60, "abcdé中"),
        generate_text(-2, 60),
        "ab " * 70,
        "ü" * 120,
    ]

    def sample_fragment() -> str:
        text = rng.choice([*shared_texts, generate_text(rng.getrandbits(32), 30)])
        start = rng.choice([0, rng.randrange(len(text))])
        return text[start : start + rng.choice([40, 99, 100, 101, 400])]

    separators = rng.choices([" ", "\n", "  ", ""], k=num_docs)
    generated_texts = [
        sep.join(sample_fragment() for _ in range(3)) for sep in separators
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generated_texts, *generated_texts[:5]]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def table(rows: Rows, **columns: list) -> pa.Table:
    """Build an Arrow table with ``doc_id``, ``text`` and any extra columns."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    return pa.table(
        {"doc_id": ids, "text": pa.array([t for _, t in rows], pa.string()), **columns}
    )


def create_documents_df(spark: SparkSession, rows: Rows, **columns: list) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return spark.createDataFrame(table(rows, **columns))


def write_source(source_dir: Path, **tables: pa.Table) -> str:
    """Write the tables as Parquet inputs for the built-in queries and return the directory."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def read_texts(source_dir: str) -> dict[int, str | None]:
    """Read the texts in a source directory, keyed by document id."""
    columns = pq.read_table(f"{source_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def run_reference_query(name: str, source_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB against the documents in a source directory."""
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'")
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(tokenizer_dir, name)
