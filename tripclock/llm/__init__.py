"""Prepare text corpora for language-model training: filter, deduplicate, score and mix them.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, and follow these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* A document's composite key is its id and text. Rows that share only the id are different
  documents. Rows that share both are the same document and each receives its result, unless the
  operator specifies otherwise.
* When ties are broken by smallest id, nulls sort last and equal ids are ordered by a hash of the text.
* Other columns pass through unchanged, except that a result column overwrites one of the same name.
* Empty input produces an empty result with the usual schema.
"""
