"""The NDJSON credit feed: envelope parsing, routing and the streaming ingest."""
