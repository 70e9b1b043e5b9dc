"""Incrementally scan all file versions for secrets, scanning each distinct content only once.

Blobs are content-addressed by SHA-256. A ledger records the rule versions applied to each blob and
their findings, so a run only processes new content and new or changed rules. The ledger stores
offsets, never the secrets themselves. The scan runs entirely in the JVM.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from eventmart.llm.arrays import let, running_totals
from eventmart.llm.documents import split_by_bloom_filter, text_or_empty
from eventmart.operators.joins import join_group_aggregates
from eventmart.runtime import materialize, empty_dataframe
from eventmart.tables import files

_SPANS_SCHEMA = "array<struct<rule: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose ``group`` is shorter than
    ``min_length`` characters is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return end-exclusive match offsets in code points, derived from gap and match lengths."""
        pattern = lit(self.pattern)

        def build_span(match: Column, end: Column) -> Column:
            return struct(lit(self.version), end - length(match), end)

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(split(text, pattern), 1, size(matches))
            lengths = zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match)
            )
            all_spans = zip_with(matches, running_totals(lengths), build_span).cast(
                _SPANS_SCHEMA
            )
            values = (
                regexp_extract_all(text, pattern, self.group) if self.group else matches
            )
            valid_spans = zip_with(
                all_spans,
                values,
                lambda span, value: when(length(value) >= self.min_length, span),
            )
            return when(size(matches) > 0, F.filter(valid_spans, isnotnull)).otherwise(
                array()
            )

        return let(regexp_extract_all(text, pattern, 0), locate_matches)


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials identified by their documented format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet table of scan results. Concurrent writers are not supported.

    The rule versions applied to a blob are stored in the same row as their findings, so an
    interrupted run can never mark a blob as scanned without recording its findings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def entries(self) -> DataFrame:
        if not files.exists(self._spark, self._folder):
            return empty_dataframe(self._spark, StructType.fromDDL(_LEDGER_SCHEMA))
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self,
        file_versions: DataFrame,
        key_cols: Sequence[str],
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan each row's ``text`` as needed, update the ledger and return findings for every row.

        The result has the ``key_cols`` (such as path and revision), ``blob_sha256`` and
        ``findings``, an array of ``kind``, ``start`` and ``end`` sorted by start and then rule
        order. Texts are never truncated, and null text is treated as empty. Rows with null or
        duplicate keys are preserved.
        """
        blob_hash = unhex(sha2(text_or_empty(), 256)).alias("blob")
        blob_refs = materialize(
            file_versions.select(struct(*key_cols).alias("place"), blob_hash)
        )
        blobs = materialize(blob_refs.select("blob").distinct())
        self._scan_unseen(
            file_versions.select(blob_hash, text_or_empty().alias("text")), blobs, rules
        )

        findings = (
            self.entries()
            .filter(size("spans") > 0)
            .join(blobs, "blob", "semi")
            .groupBy("blob")
            .agg(_merge_arrays("spans").alias("spans"))
            .select("blob", _current_findings(col("spans"), rules).alias("findings"))
        )
        return join_group_aggregates(blob_refs, findings, "blob").select(
            "place.*",
            lower(F.hex("blob")).alias("blob_sha256"),
            coalesce("findings", array()).alias("findings"),
        )

    def _scan_unseen(
        self, texts: DataFrame, blobs: DataFrame, rules: Sequence[Rule]
    ) -> None:
        scanned = (
            self.entries().groupBy("blob").agg(_merge_arrays("rules").alias("seen"))
        )
        new_rules = array_except(_versions(rules), coalesce("seen", array())).alias(
            "rules"
        )
        pending = materialize(
            blobs.join(scanned, "blob", "left")
            .select("blob", new_rules)
            .filter(size("rules") > 0)
        )
        if pending.isEmpty():
            return
        candidates, _ = split_by_bloom_filter(texts, pending, "blob")
        spans_per_rule = [
            when(array_contains("rules", rule.version), rule.spans(col("text")))
            for rule in rules
        ]
        spans = flatten(array_compact(array(*spans_per_rule))).alias("spans")
        pending_texts = candidates.dropDuplicates(["blob"]).join(pending, "blob")
        pending_texts.select("blob", "rules", spans).write.mode("append").parquet(
            self._folder
        )


def _versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _merge_arrays(array_col: str) -> Column:
    """Concatenate the arrays in each group.

    Groups stay small: a blob has one row per rule set change, however many paths reference it.
    """
    return flatten(collect_list(array_col))


def _current_findings(spans: Column, rules: Sequence[Rule]) -> Column:
    """Return sorted, deduplicated findings for ``rules``, excluding superseded rule versions."""

    def add_rule_rank(span: Column) -> Column:
        rank = array_position(_versions(rules), span["rule"]).cast("int")
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span["end"].alias("end")
        )

    def to_finding(span: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def deduplicate(sorted_spans: Column) -> Column:
        # Compare adjacent elements because array_distinct takes quadratic time on structs.
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    current_spans = F.filter(
        transform(spans, add_rule_rank), lambda span: span["rank"] > 0
    )
    return transform(let(sort_array(current_spans), deduplicate), to_finding)
