"""Ordinary least squares with full inference, and Pearson correlation.

Spark reduces the rows to means and centred cross-products in a single aggregation. The rest is linear algebra on
matrices whose size depends only on the number of terms.
"""
