"""Transformations that prepare a text corpus for language model training.

Unless noted otherwise, they take a DataFrame with an integer ``doc_id`` and a ``text`` column. A
*word* is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Nothing else in the library depends on this package.
"""
