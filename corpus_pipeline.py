"""From raw documents to token ids: good text, once each, in the wanted mix."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playlens.llm.byte_pairs import encode_texts
from playlens.llm.jobs import good_documents, labelled_languages
from playlens.llm.mixing import mixed_documents, mixing_rates
from playlens.llm.runs import small_batches
from playlens.llm.shingle_join import one_of_each, shingle_components
from playlens.tables import read_table
from playlens.workspace import run_dir


def _stored(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Writes rows whose texts Python works on, few at a time, and reads them again."""
    written = run_dir(spark, job)
    with small_batches(spark):
        rows.write.parquet(written)
    return spark.read.parquet(written)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model of good and bad lines accepts; null and empty texts are judged alike, repeated rows each."""
    return _stored(spark, good_documents(docs, read_table(spark, sf_dir, "labels")), "good-text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles; those without words or doc_id stay."""
    with small_batches(spark):
        return one_of_each(docs, shingle_components(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of rarer languages more than once; rows without a doc_id once."""
    return mixed_documents(docs, mixing_rates(docs, labelled_languages(docs, read_table(spark, sf_dir, "labels"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of each document; a null or empty text has none, and repeated rows are encoded each."""
    return _stored(spark, encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1 << 22), "encoded")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_languages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written and read again."""
    docs, written = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{written}/{k}")
        docs = spark.read.parquet(f"{written}/{k}")
    return docs
