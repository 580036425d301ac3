"""Preparation of text corpora for training language models.

Each module holds one operation on a DataFrame of documents, pages,
conversations or vectors; :mod:`bikeflow.llm.jobs` applies them to whole tables.
"""
