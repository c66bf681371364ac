"""Operators that prepare text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this package; it may import the library's general helpers.
"""
