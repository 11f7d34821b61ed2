"""Preparing text corpora for language-model training on Spark.

Each module holds one operator on a table of documents (or pages): exact and
near duplicates, URL filtering, language identification, scoring with a
language model, benchmark decontamination, mixing, sharding, token counts,
secret scans, vector clusters, importance samples and page texts.  ``queries`` applies them to the tables under a root folder.
"""
