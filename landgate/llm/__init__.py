"""Preparing text corpora for language-model training, on Spark.

One module per step: near-duplicate and repeated-passage detection, language
identification, toxicity scores, benchmark decontamination, quality rules,
pseudonyms for personal data, tool-call formatting, source mixing and compressed
token files. ``jobs`` runs each over a folder of tables. Nothing outside this
package imports it.
"""
