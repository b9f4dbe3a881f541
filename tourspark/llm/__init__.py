"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames with its own parameters; ``jobs``
applies them to the stored tables. Nothing outside this package imports it.
"""
