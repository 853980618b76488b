"""Production settings for the corpus jobs, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.jaccard import JaccardJoin
from ledgerloom.llm.mixing import SourceMix
from ledgerloom.llm.packing import chunk_documents, pack_chunks
from ledgerloom.llm.quality import QualityModel, fit_quality_model
from ledgerloom.llm.tokens import Encoder, vocabulary_path
from ledgerloom.operators.frames import derive
from ledgerloom.session import scale_shuffle_partitions
from ledgerloom.sources.tables import ParquetFolder

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
QUALITY_THRESHOLD = 0.3

NEAR_DUPLICATES = JaccardJoin(threshold=0.75, shingle_words=5)
MIX = SourceMix(weights=(5, 2, 1), total=1.5, max_epochs=2)

END_ID = 2
SEQUENCE_TOKENS = 1024
SEQUENCE_VOCABULARY = "byte_bpe_50k.json"
FILE_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    tables = ParquetFolder(spark, folder)
    scale_shuffle_partitions(spark, tables.size_of(name))
    return tables.read_as_stored(name)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model using positive labels outside the 20% holdout set. All other labels are ignored."""
    return fit_quality_model(docs, labels.filter(f"quality = 1 AND NOT {IS_HELD_OUT}"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    return pack_chunks(_build_chunks(docs).drop("ids"), SEQUENCE_TOKENS).select(
        "piece.*", "sequence_id", "offset"
    )


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the `packing_plan` columns plus `ids`. A sequence is its chunks' ids concatenated in `offset` order."""
    packed = pack_chunks(_build_chunks(docs), SEQUENCE_TOKENS).select(
        "piece.*", "sequence_id", "offset"
    )
    return packed.select(*packed.drop("ids").columns, "ids")


def _build_chunks(docs: DataFrame) -> DataFrame:
    encoder = Encoder(docs.sparkSession, vocabulary_path(SEQUENCE_VOCABULARY), END_ID)
    return derive(
        chunk_documents(docs, encoder, SEQUENCE_TOKENS), ids_crc32="crc32(ids)"
    )
