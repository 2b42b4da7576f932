"""Preparing text corpora for training language models.

Each module holds one operator with a general interface over any documents table, and
the job that runs it over the `documents` table of a source folder.
"""
