"""Preparation of text corpora for language-model training.

Each module holds one operation on a DataFrame of documents, pages, turns or
vectors: token counts per section, near-duplicate groups, licence notices,
exact nearest vectors, main text of web pages, toxicity scores, packing into
fixed-length sequences, chat formatting, benchmark decontamination, secret
search, hard negatives, shared beginnings of conversations and quality scores. ``queries`` applies them to the tables of a data folder.
"""
