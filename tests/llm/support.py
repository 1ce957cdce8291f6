"""Small synthetic corpora and shared test helpers."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two\twords \n",
    "Ünïcödé ΣΟΦΌΣ é 日本語 🙂🙂 no break wide \x00nul\x1cfs",
    "it's <|endoftext|> 12,345 <s> ^ don't",
    "x" * 3000,
    " ".join(f"w{i % 701}" for i in range(30_000)),
]

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "block",
    "component_id",
    "cut",
    "features",
    "fold",
    "group",
    "host",
    "key",
    "label",
    "language",
    "length",
    "n_words",
    "offset",
    "original",
    "paths",
    "probability",
    "row",
    "score",
    "shard",
    "start",
    "tokens",
    "word",
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def random_text(rng: Random, n_words: int, n_distinct: int = 2000) -> str:
    return " ".join(f"t{rng.randrange(n_distinct)}" for _ in range(n_words))


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions, "doc_id"
    )
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def with_edge_case_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return ``texts`` as rows, adding a null ID, an exact duplicate, and a duplicate ID with null text."""
    duplicate_id = max(doc_id for doc_id, text in texts.items() if text)
    return [
        *texts.items(),
        (None, "row without an id"),
        (duplicate_id, texts[duplicate_id]),
        (duplicate_id, None),
    ]


def read_column(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def smallest_reachable(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
