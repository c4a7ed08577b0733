"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames; :mod:`callpulse.llm.jobs` binds
them to a folder of tables.
"""
