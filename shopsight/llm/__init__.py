"""Preparing text, chat and vector corpora for training language models.

Each module holds one operator that works on any DataFrame, and the job that
applies it to a data folder. The rest of the library doesn't import this package.
"""
