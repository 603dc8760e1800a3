"""Named corpus jobs. Each takes ``(spark, root)``, where ``root`` is the folder that holds the tables
``documents``, ``labels`` and ``embeddings`` as Parquet, and returns one row for each document or query.

Vocabulary files are read from the folder named by the environment variable ``TOKENIZER_DIR`` unless a
path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.common import corpus_table
from adlake.llm.filter_audit import audit_filters, document_failures
from adlake.llm.minhash import near_duplicates
from adlake.llm.mixing import mix_documents
from adlake.llm.multi_index import nearest_neighbours
from adlake.llm.nbest import segment_documents
from adlake.llm.packing import pack_documents
from adlake.llm.passages import shared_windows
from adlake.llm.personal_data import find_personal_data
from adlake.llm.quality import quality_verdicts
from adlake.llm.repeats import without_repeats
from adlake.llm.simhash import simhash_groups
from adlake.llm.toxicity import held_out_toxicity

#: One vector in so many is a query of the neighbour search.
QUERY_STEP = 50


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as packed token sequences of equal length."""
    return pack_documents(corpus_table(spark, root, "documents"), ranks_path or vocabulary("byte_bpe_50k.tiktoken"), end_id=50256)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of the held-out fifth."""
    return held_out_toxicity(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the strict spans."""
    found = find_personal_data(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for a mix with flattened shares of source, language and topic."""
    mixed = mix_documents(corpus_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "mean_draws")


def segmentations(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The best segmentations of every document into SentencePiece pieces, and whether decoding gives back its text."""
    return segment_documents(corpus_table(spark, root, "documents"), model_path or vocabulary("piece_bpe_32k.model"), check=True)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(corpus_table(spark, root, "documents"), width=4)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of one vector in fifty."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what is left.

    ``n_shared_windows`` also counts what documents share in passages too short to be removed, from fifty words on.
    """
    documents = corpus_table(spark, root, "documents")
    found = without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return found.join(shared_windows(documents), "doc_id", "left").fillna(0, ["n_shared_windows"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(corpus_table(spark, root, "documents"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group of documents that it is close to."""
    return simhash_groups(corpus_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order of the filters."""
    return audit_filters(document_failures(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")))
