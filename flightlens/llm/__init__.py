"""Operators for preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies
them to the standard tables of a data folder.
"""
