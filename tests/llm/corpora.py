"""Small synthetic text corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skysieve.storage import create_local_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row new variant group salt key source order rank count start end kind line line_no word"
    " size kept runs ids draw quality part place bounds class component vector dotted.name"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    generator: random.Random, n_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate alphabetic words with a skewed distribution: a few are frequent, most are rare."""
    word_ids = (int(vocab_size ** generator.random()) for _ in range(n_words))
    return [
        str(word_id).translate(str.maketrans("0123456789", "etaoinshré"))
        for word_id in word_ids
    ]


def apply_random_edits(
    generator: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edited_words = list(words)
    for i in generator.sample(range(len(words)), n_edits):
        edited_words[i] = f"edit{generator.randrange(10**9)}"
    return edited_words


def make_edge_case_texts(generator: random.Random) -> list[str | None]:
    return [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c\n",
        "one",
        "ONE",
        "É é   😀 a\x00b\r\nend\n",
        "same " * 400,
        "x" * 20_000,
        " ".join(generate_words(generator, 40_000, 10**6)),
    ]


def make_corpus_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, with ``CLASHING_COLUMNS`` added."""
    df = create_local_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def assert_extra_columns_kept(rows) -> None:
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"extra"}


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
