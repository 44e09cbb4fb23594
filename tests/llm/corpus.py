"""Helpers for building small test corpora. All words are synthetic, generated from syllables."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge import crosscheck
from tests.support import assert_same_rows

SYLLABLES = {
    "north": "ka ri sto ven ul tha".split(),
    "south": "mé lo çu pa ñi zo".split(),
}
# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = """a b block bucket component count digest document filter_word grade group ids kept key labels length
    n_words offset original payload piece prediction row score signature size verdict""".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of document IDs and texts, with extra columns that must not affect results."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(result: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the library's named SQL statement in DuckDB, comparing only the columns it returns."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(crosscheck.load_statement(statement_name))
        assert_same_rows(
            result.select(*expected.columns).collect(), expected.fetchall()
        )
