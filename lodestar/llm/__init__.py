"""Preparing training text at scale: near-duplicate links, repeated passages,
licence and secret scans, toxicity, benchmark overlap, source mixing, nearest
neighbours and main-text extraction.

Operators take DataFrames and return DataFrames; ``queries`` applies each of
them to the whole tables of one folder.
"""
