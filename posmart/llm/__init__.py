"""Text corpus preprocessing for language model training: extraction, filtering, dedup and tokenization.

Operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``). Other columns pass through. An output column replaces an input column of the same name;
filters that return only the input columns leave all of them unchanged. Empty input produces an
empty result with the usual schema. Nothing else in the library depends on this package.
"""
