"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id`` long, ``text`` string, any
other columns) and runs on Spark: identification of languages, removal of repeated
documents, lines and passages, token counts and encodings, toxicity scores and the
packing of documents into training sequences.  ``jobs`` applies each operator to a
folder of tables.
"""
