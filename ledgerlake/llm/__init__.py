"""Preparation of text corpora for language-model training: screening, deduplication, search,
extraction, tokenisation and packing over DataFrames of documents, pages and vectors."""
