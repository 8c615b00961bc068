"""Operators of a language-model training-data pipeline, and the queries that apply them."""
