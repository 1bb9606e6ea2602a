"""Preparing text corpora for language-model training: near-duplicates, quality,
mixing, archives, fingerprints, sharding and tokens. Nothing outside imports it."""
