"""From raw documents to training tokens in five stages.

Each stage is a function of ``(spark, docs, root)``; its result is written as Parquet and read again as the
next stage's ``docs``. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.common import corpus_table, stored
from adlake.llm.jobs import vocabulary
from adlake.llm.minhash import without_near_duplicates
from adlake.llm.mixing import mix_documents
from adlake.llm.nbest import segment_documents
from adlake.llm.personal_data import mask_personal_data
from adlake.llm.toxicity import train_toxicity, without_toxic

#: Words per shingle when near-duplicates are dropped; fewer would also drop texts that are less alike.
SHINGLE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return without_toxic(docs, train_toxicity(docs, corpus_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, the one with the smallest id."""
    return without_near_duplicates(docs, width=SHINGLE_WORDS)


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that large sources, languages and topics weigh less; scarce ones are repeated."""
    columns = ["doc_id", "text", "source", "lang"]
    return mix_documents(docs.select(*columns, F.struct(*docs.columns).alias("document"))).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text as SentencePiece ids, with its next-best segmentations."""
    return segment_documents(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
