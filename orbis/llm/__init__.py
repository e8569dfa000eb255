"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`orbis.llm.queries` applies them to the
tables of one folder.  Every operator takes DataFrames and returns DataFrames.
"""
