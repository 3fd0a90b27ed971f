"""Incremental secret scanning that runs each rule at most once per distinct text.

Each version of a text is a content-addressed blob, identified by its SHA-256 hash. A ledger records
which rule versions have run on which blobs, along with their findings. Each run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path and
version with that content. Duplicates and unchanged versions are not rescanned, and editing a rule
reruns only that rule.

A ledger row holds a ``blob_id``, a ``rule_version`` and the ``start`` and ``end`` of a finding. Each
scanned pair also has one marker row with a null span. The ledger never stores secret values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.corpus import is_broadcastable, text_or_empty
from gridledger.llm.expressions import let
from gridledger.llm.secret_rules import RULES, SecretRule
from gridledger.primitives.joins import unique_column_name
from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage.scratch import materialize
from gridledger.storage.tables import Table

MASK = "[SECRET]"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def scan_secrets(
    docs: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = RULES,
    output_col: str = "secrets",
) -> DataFrame:
    """Update the ledger and add ``output_col``, listing the secrets found in each row's ``text``.

    Each secret has a ``start`` and an exclusive ``end``, both in code points, and a ``kind``.
    Secrets are sorted by start offset, then by rule order. Null and empty texts have no secrets, and
    long texts are not truncated. Duplicate rows and all other columns, such as paths and revisions,
    pass through unchanged. An existing ``output_col`` is replaced.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    ledger_df = ledger.append(
        _scan_blobs(_find_unscanned_blobs(docs, ledger, rules), rules)
    )

    blob_col = unique_column_name("blob", docs)
    findings_col = unique_column_name("found", docs)
    findings = materialize(_aggregate_findings(ledger_df, rules)).toDF(
        blob_col, findings_col
    )
    hashed_df = docs.withColumn(blob_col, blob_id())
    scalar_cols = [
        column for column, dtype in docs.dtypes if column != "text" and "<" not in dtype
    ]
    salt_cols = [f"`{column.replace('`', '``')}`" for column in scalar_cols] or [
        blob_col
    ]
    joined_df = salted_lookup_join(hashed_df, findings, [blob_col], salt_cols)
    return joined_df.withColumn(output_col, F.coalesce(findings_col, F.array())).drop(
        blob_col, findings_col
    )


def mask_secrets(
    docs: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with ``mask``, merging overlapping spans."""
    secrets_col = unique_column_name("secrets", docs)
    secrets = F.col(secrets_col)
    masked_text = F.when(F.size(secrets) > 0, _mask_spans(secrets, mask)).otherwise(
        F.col("text")
    )
    return (
        scan_secrets(docs, ledger, rules, secrets_col)
        .withColumn("text", masked_text)
        .drop(secrets_col)
    )


def blob_id() -> Column:
    """Return the binary SHA-256 hash of a row's text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def _find_unscanned_blobs(
    docs: DataFrame, ledger: Table, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the distinct blobs left to scan, with their text and pending rule versions (``due``)."""
    blobs = docs.select(blob_id().alias("blob_id"), text_or_empty().alias("text"))
    rule_versions = F.lit([rule.version for rule in rules])
    if not ledger.exists():
        return blobs.dropDuplicates(["blob_id"]).withColumn("due", rule_versions)

    scanned_df = (
        ledger.read()
        .groupBy("blob_id")
        .agg(F.collect_set("rule_version").alias("seen"))
    )
    status_df = blobs.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    pending_versions = F.array_except(rule_versions, F.coalesce("seen", F.array()))
    pending_df = materialize(
        status_df.select("blob_id", pending_versions.alias("due")).filter(
            F.size("due") > 0
        )
    )
    if is_broadcastable(pending_df):
        return blobs.join(F.broadcast(pending_df), "blob_id").dropDuplicates(
            ["blob_id"]
        )
    return blobs.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")


def _scan_blobs(unscanned_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the pending (blob, rule version) pairs and return their ledger rows.

    Match offsets are running sums of gap and match lengths. The blobs are already partitioned by
    ``blob_id``, so the window needs no additional shuffle.
    """
    scans = [
        F.when(
            F.array_contains("due", rule.version),
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                _find_rule_matches(rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    pairs = unscanned_df.select("blob_id", F.inline(F.array_compact(F.array(*scans))))
    matches = pairs.select("blob_id", "rule_version", F.posexplode_outer("matches"))
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("pos")
    length = F.col("col.length")
    start = F.sum(F.col("col.gap") + length).over(match_window) - length
    spans = matches.withColumns({"start": start, "end": start + length})
    ledger_entries = spans.filter(length.isNull() | F.col("col.counts"))
    return ledger_entries.select("blob_id", "rule_version", "start", "end")


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return an array with one struct per match, plus a final struct for the trailing gap.

    Each holds the length of the preceding ``gap``, the match ``length`` and whether the capture
    meets ``min_length`` (``counts``). Returns null after a single pass if nothing matches.
    """
    pattern = F.lit(rule.pattern)

    def build_match_structs(matches: Column) -> Column:
        captures = (
            F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        return F.when(
            F.size(matches) > 0,
            F.arrays_zip(
                F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
                    "gap"
                ),
                F.transform(matches, lambda match: F.length(match)).alias("length"),
                F.transform(
                    captures, lambda value: F.length(value) >= rule.min_length
                ).alias("counts"),
            ),
        )

    return let(F.regexp_extract_all("text", pattern, 0), build_match_structs)


def _aggregate_findings(ledger_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect a sorted array of secrets for each blob with findings from the current rule versions."""
    rule_rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def build_secret_struct(span: Column) -> Column:
        kind = F.element_at(kinds, span["rank"]).alias("kind")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), kind)

    spans = F.sort_array(
        F.collect_set(F.struct("start", rule_rank.cast("int").alias("rank"), "end"))
    )
    current_findings = ledger_df.filter(F.col("start").isNotNull() & (rule_rank > 0))
    return current_findings.groupBy("blob_id").agg(
        F.transform(spans, build_secret_struct).alias("secrets")
    )


def _mask_spans(secrets: Column, mask: str) -> Column:
    """Concatenate the text segments between secrets, using ``mask`` as the separator.

    With starts and ends sorted independently, a segment exists wherever a start is at or after the
    previous end. Segments are sliced from UTF-32, which allows constant-time code point indexing.
    """
    segment_starts = F.array_prepend(F.sort_array(secrets["end"]), 0)
    segment_ends = F.array_append(secrets["start"], F.length("text").cast("bigint"))

    def extract_segments(utf32_text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32"),
            )

        return F.zip_with(segment_starts, segment_ends, extract_segment)

    return F.array_join(let(F.encode("text", "UTF-32"), extract_segments), mask)
