"""Text corpus preprocessing for language-model training: filtering, deduplication, scanning, search and tokenisation.

Nothing else in the library depends on this subpackage.

Most operators take *documents*: any DataFrame with ``doc_id`` and ``text`` columns. Null text is treated
as an empty string, and empty input gives an empty result. Reports return one row per input row, with
``doc_id`` and the report's columns. Filters and text transforms preserve the input columns. In both cases,
additional input columns may have any name.
"""
