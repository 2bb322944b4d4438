"""Preparation of text corpora for training: scoring, deduplication, scans and encoding.

Each module holds one operator over DataFrames; :mod:`voltaframe.llm.queries`
applies them to the tables of a data folder.
"""
