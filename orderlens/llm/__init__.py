"""Text operators for preparing language-model training data.

Every operator is a function of DataFrames.  ``jobs`` holds one entry point per
query; nothing outside this package imports it.
"""
