"""Helpers that turn a table into a folder of files replayed as micro-batches."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_table(src: str, folder: str, parts: int, sort_keys: list[str]) -> list[str]:
    """Writes the table sorted by ``sort_keys`` as ``parts`` files; returns their paths in order."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(k, "ascending") for k in sort_keys]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def feed(paths: list[str], live_folder: str) -> None:
    """Copies files into the folder a stream watches, with rising modification times.

    A file stream source takes files in modification-time order, so the
    times fix the order of the micro-batches.
    """
    os.makedirs(live_folder, exist_ok=True)
    start = time.time() - 10_000
    existing = len(os.listdir(live_folder))
    for i, p in enumerate(paths):
        dest = os.path.join(live_folder, os.path.basename(p))
        shutil.copy(p, dest)
        stamp = start + 10 * (existing + i)
        os.utime(dest, (stamp, stamp))
