"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents or web pages; ``jobs`` applies
them with production settings to the tables of a folder.
"""
