"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface, and the job
that applies it to a folder of tables: toxicity scoring, near-duplicate and
repeated-text removal, benchmark decontamination, source mixing, token files,
chat formatting, URL filtering and exact nearest-neighbour search.
"""
