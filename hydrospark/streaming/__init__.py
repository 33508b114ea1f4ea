"""Streaming ingest: sheet cells arriving as files, labelled and merged batch by batch."""
