"""Preparing text corpora for language models: filters, deduplication, scoring, tokens and formats.

Each module holds one operator with its own general interface;
``sillage.llm.queries`` applies them to whole tables. Operators that pass a
table's rows along return each input row as the struct column ``document``
beside their own columns, so no column name of the input can clash.
"""
