"""Operators that prepare training text: cleaning, deduplication, scanning, mixing, sharding and packing.

Each module holds one operator over DataFrames.  ``queries`` applies them to a
folder of tables and derives compact digests of their results.
"""
