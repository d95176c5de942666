"""Operators that turn web pages and raw documents into training data for language models.

- ``html``: main-text extraction from web pages.
- ``warc``: reading and writing ZIP-packaged web archives.
- ``quality``: quality scoring trained on labelled documents.
- ``dedup``: deduplication of repeated lines, near-duplicate documents and near-duplicate embeddings.
- ``merkle``: fingerprints for testing equality and locating edits.
- ``tokens``: tokenisation with source spans, and sequence packing.
- ``sharding``: balanced sharding that moves few rows when the shard count changes.

Per-text operations are column functions, usable in ``select`` or ``where`` like built-in functions.
Cross-row operators take a DataFrame and column names. They write any data they read twice to the session's
checkpoint directory first, so losing an executor only requires rerunning its own tasks.

All operators process text of any length without truncation and return an empty result for empty input. Input columns
never collide with internal columns; an input column with the same name as an output column is replaced.
"""
