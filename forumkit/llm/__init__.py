"""Preparation of training text: language, duplicates, leaks, personal data, mixing, shards.

Each module holds one operator, DataFrame in and DataFrame out. ``queries`` applies them to
the tables of a data folder.
"""
