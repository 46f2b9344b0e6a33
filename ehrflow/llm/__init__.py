"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator as a function from DataFrames to a
DataFrame; ``queries`` wires them to tables of a data folder.
"""
