"""Readers for landed tables and raw JSON, and writers for datasets, documents and the recommendation store."""
