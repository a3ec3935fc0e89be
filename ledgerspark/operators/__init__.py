"""Ledger operators: pure functions from DataFrames to a lazy DataFrame.

Journal-line inputs may hold exact repeated rows; every operator filters and
projects first, then keeps one row per line id.
"""
