"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own interface over DataFrames; ``queries``
applies them to the tables of a folder. ``corpus_pipeline`` at the top of the
repository chains five of them into one corpus-cleaning run.
"""
