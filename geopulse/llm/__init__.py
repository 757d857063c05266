"""Preparation of training text for language models: language filtering, near-duplicate
removal, secret scans, source mixing, tokenization, sharding and chat formatting.

Every operator takes and returns DataFrames or column expressions; :mod:`geopulse.llm.jobs`
applies them to the tables of a data root.
"""
