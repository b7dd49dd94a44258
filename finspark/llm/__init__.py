"""Preparation of text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame;
``queries`` applies them to the landed ``documents``, ``pages`` and
``benchmark`` tables.
"""
