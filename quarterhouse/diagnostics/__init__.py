"""Diagnostic queries that expose individual load steps for debugging.

Every function takes a directory containing either a warehouse or bronze extracts (see `Layers`).
"""
