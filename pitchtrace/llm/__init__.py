"""Operators that prepare training text at scale: filtering, deduplication, mixing, packing, archives.

Each module holds one operator as functions over DataFrames; ``queries`` applies them to whole tables.
"""
