"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own interface, and beside it the job
that applies it to the `documents` table of a data folder.
"""
