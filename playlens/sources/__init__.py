"""Reading topics, decoding their payloads, and publishing messages."""
