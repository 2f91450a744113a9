"""Operators and a pipeline that prepare text and vectors for training language models.

Each module holds one operator, usable on its own with any DataFrame;
``jobs`` reads the tables of a folder and applies the operators to them.
Nothing else in the library depends on this package.
"""
