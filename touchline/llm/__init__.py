"""Preparing text and embedding tables for language-model training.

Each module holds one operator on DataFrames; :mod:`touchline.llm.queries`
applies them to whole tables with production parameters.
"""
