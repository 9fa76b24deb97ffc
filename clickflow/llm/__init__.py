"""Operators that prepare text for training language models: filters, duplicate removal, packing and token files."""
