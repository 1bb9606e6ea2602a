"""Jobs over a folder of corpus tables, one function (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.byte_pairs import round_trip
from playlens.llm.line_quality import learn_quality, quality_score
from playlens.llm.mixing import mixing_rates
from playlens.llm.ranked_search import ranked_documents
from playlens.llm.sharding import shard_documents
from playlens.llm.shingle_join import shingle_components
from playlens.llm.spots import spot_fingerprints
from playlens.llm.token_counts import token_counts
from playlens.llm.token_files import token_index, write_tokens
from playlens.llm.url_rules import judged_urls
from playlens.llm.vector_graph import near_vectors
from playlens.llm.warc import archive_index, write_archives
from playlens.tables import read_table
from playlens.workspace import run_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their five-word shingles."""
    return shingle_components(read_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the model by."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of docs, with all their columns, whose text scores at least ``least``; null and empty texts are scored alike."""
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(model, F.col("text")) >= least)


def scored_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """docs with held_out, score (higher for better text) and predicted (1 if the score is at least ``least``).

    Columns of docs with these names are replaced. Null and empty texts are scored alike, repeated rows each.
    """
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.withColumns({"held_out": held_out(F.col("doc_id")), "score": quality_score(model, F.col("text"))})
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by a model of good and bad lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored_documents(docs, read_table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the documents that were labelled, with their language as the domain."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document, so that rarer languages get their target share of tokens."""
    docs = read_table(spark, folder, "documents")
    return mixing_rates(docs, labelled_languages(docs, read_table(spark, folder, "labels")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Components of vectors with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads them back."""
    archives = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archives)
    return archive_index(spark, archives)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return spot_fingerprints(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return shard_documents(read_table(spark, folder, "documents"), 16)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to flat files, each ended by id 2, and reads them back."""
    written = run_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), written, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_index(spark, written)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    return round_trip(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


#: Sites whose pages are kept or left out; the longest rule that fits a url decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Names that hosts of advertising, gambling and junk pages carry.
JUNK_HOSTS = {f"*{name}*/**": "block" for name in ("ads-", "adult-", "-bets", "casino-", "-pills", "spam-")}


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by the rules for its site and by the name of its host."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judged_urls(pages, SITE_RULES, JUNK_HOSTS).select("page_id", "host", "path", "rule", "verdict", "glob")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by its terms, to see what a corpus holds of a benchmark."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 50)
