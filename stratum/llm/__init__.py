"""Corpus preparation for language-model training: quality rules and scores, secret and
personal-data scans, decontamination, text extraction, language detection, source mixing,
repeated-passage removal and near-duplicate joins.

Each module holds one operator on DataFrames; ``stratum.llm.queries`` applies them to the
stored tables.
"""
