"""Preparation of text corpora for language-model training.

One module per operator. Each takes DataFrames and returns DataFrames;
``jobs`` applies them to the tables of a folder with production settings.
"""
