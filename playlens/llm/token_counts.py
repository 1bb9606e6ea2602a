"""Token counts of whole texts, without making their token ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.words import word_encoder


def _count(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, count=True)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                times = Counter(text.split())
                pieces = encoder.learn(times)
                sizes.append(len(text))
                tokens.append(sum(n * pieces[word] for word, n in times.items()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens, over_limit) for each document.

    tokenizer is a file of the tokenizers library, at the same path on every
    executor, for a tokenizer that splits at white space and drops it. Pieces
    are counted once for each distinct word that a worker meets, multiplied by how often
    each document has the word, and summed. A null text counts as empty; a
    null or repeated doc_id is kept as it is. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_count(tokenizer), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
