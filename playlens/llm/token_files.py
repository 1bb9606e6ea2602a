"""Token ids in flat binary files that a training loader can map into memory.

A folder holds, for each part, three files of little-endian integers:
``.tokens`` with all ids in 16 or 32 bits, ``.offsets`` with the 64-bit place
of each document's first id in the part and the end, and ``.docs`` with 64-bit
document ids. ``parts`` is a Parquet table that lists the parts in order with
``base``, the number of ids before each.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.runs import slices
from playlens.llm.words import word_encoder

#: What ``.docs`` holds for a null doc_id.
NO_ID = -(2**63)
PARTS = "name string, part int, docs bigint, tokens bigint, width int"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there; local files are memory-mapped."""
    if re.match(r"file:/|/", folder):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def _write_part(folder: str, tokenizer: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        encoder = word_encoder(tokenizer, end_id=end_id)
        kind = encoder.kind
        end = b"" if end_id is None else np.array([end_id], kind).tobytes()
        name, part, offsets, docs = uuid.uuid4().hex, None, [0], []
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in slices(batches, 5000):
                for ids in encoder.encode(batch.column("text")).to_pylist():
                    out.write(ids + end)
                    offsets.append(offsets[-1] + (len(ids) + len(end)) // kind.itemsize)
                docs.append(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8"))
                part = batch.column("part")[0].as_py() if batch.num_rows else part
        for kept, values in (("offsets", np.array(offsets, "<i8")), ("docs", np.concatenate(docs) if docs else np.array([], "<i8"))):
            with store.open_output_stream(f"{path}/{name}.{kept}") as out:
                out.write(values.tobytes())
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"name": name, "part": part, "docs": len(offsets) - 1, "tokens": offsets[-1], "width": kind.itemsize}], pa.schema([("name", pa.string()), ("part", pa.int32()), ("docs", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encodes every document and writes it to ``folder`` in ascending doc_id order.

    folder is new, and every executor reaches it. Each range of doc_ids is one
    part. A task that runs twice writes files of another name, and only those
    of the attempt that succeeded are listed. A null text has only the end id;
    null doc_ids come first.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(_write_part(folder, tokenizer, end_id), PARTS).write.parquet(f"{folder}/written")
    written = docs.sparkSession.read.schema(PARTS).parquet(f"{folder}/written")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    written.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).write.parquet(f"{folder}/parts")


def _read_parts(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, docs = (
                    np.frombuffer(store.open_input_file(f"{path}/{row['name']}.{kept}").read_buffer(), kind)
                    for kept, kind in (("tokens", f"<u{row['width']}"), ("offsets", "<i8"), ("docs", "<i8"))
                )
                for start in range(0, len(docs), 10_000):
                    own = slice(start, start + 10_000)
                    first, last = offsets[:-1][own], offsets[1:][own]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(first, last, strict=True)]
                    ids = pa.array(docs[own], mask=docs[own] == NO_ID)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(first + row["base"]), pa.array(last - first), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row (doc_id, start, n_tokens, ids_crc32) for each document in the files of ``folder``.

    start counts the ids of all documents before it; the checksum is of its ids
    as 32-bit little-endian integers.
    """
    parts = spark.read.schema(f"{PARTS}, base bigint").parquet(f"{folder}/parts")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks).mapInArrow(_read_parts(folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
