"""Preparation of text corpora for language-model training: cleaning, de-duplication, search and mixing.

Every operator takes DataFrames and returns DataFrames; Python code inside tasks works on
Arrow batches with numpy. Nothing else in the library imports this subpackage.
"""
