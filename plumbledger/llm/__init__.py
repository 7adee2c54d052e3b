"""Operators that prepare a text corpus for training language models.

Inputs need a `doc_id` (long) and a `text` column. Operators that add columns preserve all rows,
including duplicates, and all other columns; an input column with the same name is overwritten.
"""
