"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to a DataFrame;
``jobs`` applies them to the stored tables.  Nothing else in the library imports
this subpackage.
"""
