"""Operators that prepare text corpora for language-model training, one module each.

Every operator takes DataFrames, works on whole tables and whole texts, and keeps its
results on shared storage. ``ratecraft.llm.queries`` runs them over a folder of tables.
"""
