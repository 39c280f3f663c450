"""Text corpus preparation for language model training.

Each operator documents its required DataFrame columns, usually `doc_id` and `text`. Unless stated
otherwise, null text is treated as empty and words are delimited by ASCII whitespace. `jobs`
applies the operators to the tables in a data directory.
"""
