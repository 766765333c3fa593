"""Preparation of training data: language and toxicity models, similarity
joins, decontamination, personal data, page text, web-archive revisits,
vector search and piece encoding.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder.
"""
