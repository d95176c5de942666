"""Tokenization and packing of token ids into training sequences.

Tokenizer files are read on the driver and serialized with the tasks, so executors do not need a local copy.
"""
