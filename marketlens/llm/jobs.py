"""Runnable corpus jobs: each takes a session and a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import codec_digest
from marketlens.llm.decontamination import contaminated_documents
from marketlens.llm.language import fit_languages, predict_languages
from marketlens.llm.mixing import mix_sources, taken_words
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.page_text import extract_main_text, fit_page_model
from marketlens.llm.personal_data import personal_data_report
from marketlens.llm.placement import place_records
from marketlens.llm.token_records import token_record_digest
from marketlens.llm.toxicity import fit_toxicity, score_toxicity

#: The recipe of the training mix: sources weigh 3, 1 and 2 in turn, and give half as much again as there is.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5

STORAGE_SHARDS = 64

NEIGHBOURS = 20
NEIGHBOUR_RELAX = 1.0

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it to keep."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def _fold(folds: int) -> Column:
    """A stable fold number of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; fold 2 of 4 is held out from learning."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    model = fit_languages(documents.where("not held_out"))
    return predict_languages(documents, model, "doc_id", "held_out")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers and the like."""
    return personal_data_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return taken_words(mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_RATIO))


def document_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The storage shard of every document."""
    shards = [f"shard-{k:03d}" for k in range(STORAGE_SHARDS)]
    return place_records(_table(spark, folder, "documents").select("doc_id", "source"), "doc_id", shards)


def vocabulary_path() -> str:
    """The tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token record files; place, length and checksum as read back from them."""
    return token_record_digest(_table(spark, folder, "documents"), vocabulary_path())


def ranks_path() -> str:
    """The file of byte-pair ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def byte_pair_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte pairs and decode it again: token count and checksums of ids and bytes."""
    return codec_digest(_table(spark, folder, "documents"), ranks_path())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS, NEIGHBOUR_RELAX)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from learning."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _fold(5) == 0)
    model = fit_toxicity(documents.where("not held_out"), _table(spark, folder, "labels"))
    return score_toxicity(documents, model, "doc_id", "held_out")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_main_text(pages, fit_page_model(pages))
