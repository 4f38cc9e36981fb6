"""Text corpus preparation for language model training: filtering, deduplication, mixing, formatting and packing.

Unless documented otherwise, each operator returns one row per input row, including duplicates, and treats
null text as an empty string. Output columns overwrite input columns with the same name.
"""
