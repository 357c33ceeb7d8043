"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` runs them over a folder of tables with the standard parameters.
"""
