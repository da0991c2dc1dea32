"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "result row row_key summary_row_key marks repeats n_words Score evidence label strength host "
    "digest copy_of leaks contaminated scan secrets n_tokens number group start entry count a.b"
).split()

_SYLLABLES = "ka lo mi ren sut va del pho ur in ta bes".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words with enough variety to avoid accidentally repeated 5-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    """Return the output of :func:`generate_words` as a space-separated string."""
    return " ".join(generate_words(seed, n_words))


def replace_words(original: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = original.split()
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f "),
    (904, "one"),
    (905, "naïve 日本語 text 🌧 with\0nul and\x1fseparators"),
    (906, text(906, 40)),
    (906, text(906, 40)),
    (906, text(907, 40)),
    (None, text(908, 40)),
    (None, None),
    (909, "x" * 300_000),
    (910, text(910, 200_000)),
]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column to ``df`` for each name in :data:`CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of a DuckDB query over ``documents``."""
    table = df.sparkSession.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    with duckdb.connect() as connection:
        connection.register("documents", table)
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        is_double = [dtype == "double" for _, dtype in df.dtypes]
        assert_same_rows(list(map(tuple, df.collect())), result.fetchall(), is_double)
