"""Operators that prepare text corpora and their companion tables for model training."""
