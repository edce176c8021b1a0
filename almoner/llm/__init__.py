"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and archiving.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* a *word* is a run of characters other than ASCII whitespace (``\\x09`` to ``\\x0D`` and ``\\x20``);
* null text is treated as empty, and text is never truncated;
* null ids sort last, and rows with duplicate ids remain separate rows;
* empty input produces an empty result with the normal output schema;
* reports ignore extra columns and filters pass them through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""
