"""Operators for preparing language-model training data.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to the ``documents`` or ``conversations`` table of a folder.
"""
