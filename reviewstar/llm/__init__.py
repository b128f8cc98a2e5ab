"""Training-data operators: deduplication, scoring, tokenisation, mixing and packing of text corpora.

Every module holds one operator as a function from DataFrames to a DataFrame
with its own general interface. ``jobs`` applies them to a folder of corpus
tables. Intermediate tables go to the session's shared checkpoint folder and
are removed when the application ends.
"""
