"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenisation.

The operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` is a valid id, and rows with the same id but different text are distinct documents;
- reports have one row per input row, and empty input produces empty output;
- extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""
