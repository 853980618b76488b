"""Shared helpers for the operators' input documents and temporary storage.

A document is a row with a `doc_id` and a `text`. Operators read only the columns they reference explicitly. Those
that return full rows pack them into a single struct, so input columns cannot collide with internal column names.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from ledgerloom.operators.frames import derive, summarise
from ledgerloom.session import checkpoint_result, configure_session

# Text that is safe to decode in Python: null becomes an empty string and invalid bytes become replacement characters.
VALID_UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"

# Identifies and orders documents even when ids are null or duplicated. Only rows with the same id and text share a key.
DOCUMENT_KEY = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"

# The size of the bitmap filter that `prefiltered_join` broadcasts, in 64-bit words.
BITMAP_FILTER_WORDS = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_doc_key(docs: DataFrame, key_expr: str = DOCUMENT_KEY) -> DataFrame:
    """Return each row's `doc_key`, with the full row packed into a `document` struct."""
    # Match the key's checkpointed type so that joins need no cast, which would cause a second shuffle.
    typed_key = expr(key_expr).cast("struct<doc_id: bigint, text_hash: bigint>")
    return docs.select(typed_key.alias("doc_key"), struct("*").alias("document"))


def deduplicate_documents(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_key`. Spark prunes duplicates map-side before the shuffle."""
    ranked = derive(
        keyed_docs,
        repeat="row_number() OVER (PARTITION BY doc_key ORDER BY doc_key.text_hash)",
    )
    return ranked.filter("repeat = 1").drop("repeat")


def prefiltered_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, prefiltering `large_df` with a bitmap of the join keys so most of its rows skip the shuffle.

    The bitmap has a fixed size. Beyond tens of millions of keys its false positive rate grows, and this degrades to
    a regular join. `small_df` is evaluated twice.
    """
    word = f"pmod(xxhash64({key}), {BITMAP_FILTER_WORDS})"
    bit = f"shiftleft(1L, int(shiftright(xxhash64({key}), 58)))"
    bitmap = broadcast(
        summarise(small_df, [f"{word} AS _word"], _bits=f"bit_or({bit})")
    )
    return large_df.join(
        bitmap, expr(f"_word = {word} AND _bits & {bit} <> 0"), "left_semi"
    ).join(small_df, key)


def run_checkpointed_steps(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job made of checkpointed steps, and persist only its result as a table in the shared folder.

    Losing an executor recomputes at most the current step, and each step's shuffle files are removed when it finishes.
    """
    with releasing_shuffles(configure_session(spark)):
        return checkpoint_result(spark, steps)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files after each write instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
