"""Text-corpus preparation on Spark: quality rules, deduplication, decontamination,
toxicity scores, URL rules, token counts, BPE coding, chat formatting and sharding.

Every operator takes and returns DataFrames; `queries` holds one ready-to-run job per
operator over a folder of corpus tables.
"""
