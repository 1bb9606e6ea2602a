"""DataFrame-to-DataFrame operators of the playback service."""
