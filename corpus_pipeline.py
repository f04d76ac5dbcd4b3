"""From raw documents to token files: the corpus pipeline.

Each stage takes the documents that the stage before it kept, and is written as
Parquet before the next one reads it, so a stage that fails is repeated alone.
All stages but the last return the columns of ``documents`` (doc_id, text, lang,
source, n_chars), and further columns if there are any. Null and empty texts have
no letters and go first; an empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import without_benchmark
from marketlens.llm.jobs import MIX_RATIO, SOURCE_WEIGHTS, vocabulary_path
from marketlens.llm.language import UNKNOWN, fit_languages, predict_languages
from marketlens.llm.mixing import mix_sources, mixed_documents
from marketlens.llm.near_duplicates import without_near_duplicates
from marketlens.llm.storage import new_folder
from marketlens.llm.token_records import token_record_digest

#: Documents that share this percentage of their five-word runs count as copies of one text.
COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; fill in missing language labels.

    Texts in several languages stay. If no document has a label, there is nothing
    to learn from and all of them stay as they are.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    # The result has columns of its own, which documents may have as well.
    own = {c: f"own {c}" for c in docs.columns}
    found = predict_languages(docs.select("text", *[F.col(f"`{c}`").alias(name) for c, name in own.items()]), model, *own.values())
    known = found.where(F.col("lang_pred") != UNKNOWN).withColumn(own["lang"], F.coalesce(f"`{own['lang']}`", "lang_pred"))
    return known.select(*[F.col(f"`{name}`").alias(c) for c, name in own.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs, COPY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what the recipe gives it; what is taken twice comes twice."""
    return mixed_documents(docs, mix_sources(docs, SOURCE_WEIGHTS, MIX_RATIO))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into token record files and return what is read back from them."""
    return token_record_digest(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
