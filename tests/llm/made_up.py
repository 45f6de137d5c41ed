"""Synthetic text generators and table builders for tests."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, added to test inputs to check for name collisions.
CONFLICTING_COLUMNS = (
    "count",
    "digest",
    "ids",
    "kept",
    "label",
    "line",
    "prediction",
    "repeats",
    "score",
    "section",
    "spans",
    "start",
    "verdict",
    "whole",
    "words",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\xa0",
    "one",
    "İß ǅ Σ 😀 é\x00",
    "it's <|endoftext|>!'ll 12",
    "x" * 5000,
]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` random words."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` of them replaced at random."""
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        generate_words(rng, 1)[0] if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def table(spark, ddl: str, rows):
    """Create a DataFrame with a few partitions and extra columns that collide with the operators' internal names."""
    column_names = [column.split()[0] for column in ddl.split(", ")]
    schema = spark.createDataFrame([], ddl).limit(0).toArrow().schema
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Create a DataFrame from ``doc_id, text`` rows."""
    return table(spark, "doc_id bigint, text string", rows)


def write_documents(data_dir, rows) -> str:
    """Write ``doc_id, text, lang`` rows as the ``documents`` table in ``data_dir`` and return the directory path."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    records = [dict(zip(schema.names, (*row, None, len(row[1] or "")))) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def run_documents_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
