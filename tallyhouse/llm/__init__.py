"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

Document operators read the columns `doc_id` (an integer) and `text`. Where order matters,
documents are sorted by ascending id with nulls last.
"""
