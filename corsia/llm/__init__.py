"""Operators that prepare text, vectors and conversations for language-model training.

Each module holds one operator over plain DataFrames; ``corsia.llm.jobs`` binds them to
the tables of a data folder.
"""
