"""Preparation of text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``queries``
applies the operators to the tables of a corpus folder.
"""
