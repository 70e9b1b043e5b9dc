"""Replace personal identifiers (PII) with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. The mapping is therefore consistent across
documents, tasks and runs, and distinct values stay distinct, without a lookup table or a shuffle.
Anyone with the key can reverse the replacement, so this is pseudonymization, not anonymization.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from eventmart.llm.chunks import map_text_chunks
from eventmart.llm.feistel import KeyedCycle
from eventmart.llm.identifiers import IDENTIFIERS, Identifier

_REWRITE_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(
    docs: DataFrame, key: bytes, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, ``n_replaced`` and replaced ``spans`` per row.

    Covers email addresses, IBANs, card, social security and phone numbers, IPv4 addresses and
    numeric dates. Matches that fail checksum or date validation are left unchanged. Lengths are
    preserved, so spans (in code points, end exclusive) apply to both input and output. Texts are
    never truncated; null and empty texts are unchanged. Null ids and duplicate rows pass through.
    """
    return _rewrite(docs, key, identifiers, direction=1)


def restore(
    docs: DataFrame, key: bytes, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key. The output schema is the same."""
    return _rewrite(docs, key, identifiers, direction=-1)


def _rewrite(
    docs: DataFrame, key: bytes, identifiers: Sequence[Identifier], direction: int
) -> DataFrame:
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")

    def replace(identifier: Identifier, value: str) -> str | None:
        def permute(number: int, size: int, *is_allowed: Callable[[int], bool]) -> int:
            return KeyedCycle(key, identifier.kind, size).move(
                number, direction, *is_allowed
            )

        return identifier.replace(value, permute)

    def rewrite_text(text: str) -> tuple[str | None, list[tuple]]:
        replaced_mask = bytearray(len(text))
        edits = []
        for identifier in identifiers:
            for match in identifier.pattern.finditer(text):
                start, end = match.span()
                if not any(replaced_mask[start:end]) and (
                    replacement := replace(identifier, match[0])
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    edits.append((start, end, identifier.kind, replacement))
        edits.sort()
        spans = [(kind, start, end) for start, end, kind, _ in edits]
        return _apply_edits(text, edits) if edits else None, spans

    def rewrite_chunk(texts: pa.Array) -> list[tuple]:
        """Rewrite a chunk of texts, sending only the modified ones back to the JVM."""
        results = [(None, [])] * len(texts)
        for i in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")).tolist():
            results[i] = rewrite_text(texts[i].as_py())
        return results

    return docs.select(
        "doc_id", "text", map_text_chunks(rewrite_chunk, _REWRITE_SCHEMA).alias("new")
    ).select(
        "doc_id",
        coalesce("new.text", "text").alias("text"),
        F.size("new.spans").alias("n_replaced"),
        "new.spans",
    )


def _apply_edits(text: str, edits: list[tuple[int, int, str, str]]) -> str:
    parts, last_end = [], 0
    for start, end, _, replacement in edits:
        parts += [text[last_end:start], replacement]
        last_end = end
    return "".join(parts) + text[last_end:]
