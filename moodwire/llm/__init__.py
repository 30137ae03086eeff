"""Preparing text corpora for language-model training: tokenising, filtering, removing
duplicates, packing, sharding and searching, each as one Spark operator over a DataFrame.

Every operator takes the columns it needs by name, ignores all others, and returns only its
own columns, so extra columns never clash. ``queries`` applies the operators to whole tables.
"""
