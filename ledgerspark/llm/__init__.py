"""Preparing a text corpus for training language models.

Every module holds one operator with its own parameters and, where there is a
fixed job over the corpus tables, a function of ``(spark, folder)``.
"""
