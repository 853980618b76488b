"""Small test corpora and simple reference implementations. All texts, pages and vectors are synthetic."""

import random
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.operators.frames import from_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "document",
    "node",
    "component",
    "size",
    "score",
    "copies",
    "lines",
    "piece",
    "row",
    "lot",
    "digest",
    "cell",
    "rank",
    "_key_hash",
    "odd.name",
)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return with_conflicting_columns(from_rows(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
