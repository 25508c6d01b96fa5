"""Curation of text corpora for language-model training: extract, filter, deduplicate and mix.

Operators take a DataFrame of documents with `doc_id` and `text` columns and follow these
conventions unless documented otherwise:

- Null text is treated as empty, and a null id is treated as a regular value.
- Documents are keyed by both id and text. Duplicate rows get the same result.
- Extra columns do not affect an operator. Added columns overwrite existing ones of the same name.
- Empty input produces empty output with the usual schema.
"""
