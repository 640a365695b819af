"""Operators for preparing text and vectors as training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder with the parameters used in production.
"""
