"""Text preparation for language-model training: filtering, deduplication, mixing and export.

Operators read only their documented columns, usually ``doc_id`` and ``text``, so other columns may
have any name. Operators that filter or reorder documents pass all columns through unchanged. Empty
input produces an empty result with the usual schema.
"""

from eventmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
