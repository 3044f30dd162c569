"""Synthetic documents and brute-force reference helpers shared by the corpus tests."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\0",
    "a\xa0b c",
    "größe 日本語 😀 İ",
    "xy" * 300,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with at most three partitions from a DDL schema and tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def create_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` random synthetic words."""
    syllables = ["ba", "de", "ki", "lo", "mu", "ña", "pe", "ri", "su", "tö", "va", "ze"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text`."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
