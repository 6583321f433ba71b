"""Operators that turn a raw document corpus into training data.

Every operator takes a DataFrame of documents and keeps working when the corpus
no longer fits one machine: per-document work runs inside Spark tasks, anything
compared across documents goes through a shuffle on a well-spread key, and only
data with a checked size is broadcast.
"""
