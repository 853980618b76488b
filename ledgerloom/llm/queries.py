"""Queries that run each corpus operator with its production settings on the full tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.llm import recipe
from ledgerloom.llm.licenses import LicenseScan
from ledgerloom.llm.lines import dedup_lines
from ledgerloom.llm.main_text import extract_main_text
from ledgerloom.llm.nearest import VoronoiSearch
from ledgerloom.llm.recipe import read_table
from ledgerloom.llm.similar_vectors import PermutationIndex
from ledgerloom.llm.token_files import (
    read_token_files,
    with_corpus_offset,
    write_token_files,
)
from ledgerloom.llm.tokens import Encoder, vocabulary_path
from ledgerloom.llm.vectors import IS_FINITE
from ledgerloom.operators.frames import derive, project
from ledgerloom.session import create_scratch_folder


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report the lines removed from each document."""
    deduplicated = dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return project(
        deduplicated,
        "document.*",
        "n_lines",
        "removed_lines",
        n_removed="size(removed_lines)",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels outside the 20% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = recipe.quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id",
        expr(recipe.IS_HELD_OUT).alias("held_out"),
        model.score(docs.text).alias("score"),
    )
    return derive(scored, predicted=f"int(score >= {recipe.QUALITY_THRESHOLD}D)")


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50.

    Embeddings are first quantised to units of 1/256.
    """
    finite = read_table(spark, sf_dir, "embeddings").filter(IS_FINITE)
    vectors = project(
        finite, "vec_id", embedding="transform(embedding, x -> floor(256 * double(x)))"
    )
    return VoronoiSearch(k=5).top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    plan = derive(
        recipe.MIX.plan(read_table(spark, sf_dir, "documents")), taken="copies * size"
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return project(extracted, "page_id", "url", "text", n_chars="bigint(length(text))")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return PermutationIndex(threshold=0.9).groups(
        read_table(spark, sf_dir, "embeddings")
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back to get each document's offset, length and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    encoder = Encoder(spark, vocabulary_path(recipe.FILE_VOCABULARY), recipe.END_ID)
    write_token_files(read_table(spark, sf_dir, "documents"), path, encoder)
    digests = derive(read_token_files(spark, path), ids_crc32="crc32(ids)").drop("ids")
    return with_corpus_offset(digests, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within 1024-token training sequences."""
    return recipe.packing_plan(read_table(spark, sf_dir, "documents"))


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return recipe.NEAR_DUPLICATES.groups(read_table(spark, sf_dir, "documents"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license phrases, matched license notices and best match score."""
    return project(
        LicenseScan().scan(read_table(spark, sf_dir, "documents")),
        "doc_id",
        "n_words",
        n_base="bigint(size(phrases))",
        first_word="array_min(phrases.word)",
        last_word="array_max(phrases.word)",
        base_labels="array_join(array_sort(array_distinct(phrases.label)), ',')",
        labels="array_join(labels, ',')",
        score="IF(size(phrases) > 0, 1D, coalesce(array_max(matches.containment), 0D))",
    )
