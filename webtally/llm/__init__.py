"""Prepare text corpora for language-model training: filtering, deduplication, decontamination and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- A document is identified by its id and text. Duplicate rows count as one document and all get the same result.
  Rows with the same id but different text are separate documents, ordered by a hash of the text.
- Null ids are preserved and sort last.
- Other columns pass through, but are overwritten by output columns of the same name.
"""
