"""Operators that turn a document corpus into training data for language models.

Each module holds one operator: its DataFrame functions, and a query of
``(spark, folder of tables)`` that applies it to a whole table.
"""
