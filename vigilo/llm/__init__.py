"""Preparing text corpora for training language models.

Quality scoring and rules, secret and licence scans, benchmark
decontamination, near-duplicate and repeated-passage removal, language
identification, URL filters and source mixing. Every operator takes and
returns DataFrames.
"""
