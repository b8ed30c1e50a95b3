"""Nearest-neighbour joins: ``euclidean`` for dense vectors and ``cosine`` for sparse vectors.

Both index only the first few duplicates of a vector, compute an initial bound from the most likely neighbours, and
prune the parts of the index that cannot improve on it. ``tiles`` partitions the search into tasks of bounded size.
"""
