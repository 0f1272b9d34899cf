"""Preparation of text and vectors for training language models.

Each module holds one operator on DataFrames, and the job that runs it on the
tables of a data folder. Nothing outside this subpackage imports it.
"""
