"""Preparing text and vectors for language-model training.

Each module holds one operator, a function from DataFrames to DataFrames, and the job that applies
it to a folder of tables. The operators share one rule: a key, source or group of copies may hold a
third of all rows, so nothing gathers such a group in one task, and only tables of a proven size
reach every task.
"""
