"""Preparation of text corpora for language-model training.

Every module holds one operator as functions from DataFrames to DataFrames;
``jobs`` has the entry points that read the tables of a data folder.
"""
