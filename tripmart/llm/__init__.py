"""Operators that preprocess a text corpus for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if its ``doc_id`` is null or duplicated.
- Extra columns are ignored regardless of name, and filtering operators pass them through unchanged.
- Empty input produces an empty result with the same output schema.

Intermediate results are written to the cluster's shared storage, so losing an executor only
requires rerunning its tasks.

Python workers process text in batches of a few megabytes. SimHash, language identification and
toxicity scoring also split long texts into chunks, so their memory use beyond the text itself is
bounded by one chunk plus the longest word. Tokenization and token alignment do the same, but also
buffer their output. Substring deduplication and toxicity training keep a few numbers in memory for
each word of the current text.
"""
