"""Operators that prepare text corpora, vectors and web archives for training language models."""
