"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames and lives in a module of its own;
``queries`` applies them to whole tables of a folder.
"""
