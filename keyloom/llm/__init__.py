"""Preparation of text corpora and embeddings for training language models.

Each module holds one operator with a general interface and a ``run_`` function
of (spark, folder) that applies it to the folder's ``documents`` or
``embeddings`` table.
"""
