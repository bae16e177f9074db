"""Preparation of language-model training data: one module per operator.

Each module has a general operator over DataFrames and a thin job of (spark, tables) that
applies it to the whole `documents` or `conversations` table.
"""
