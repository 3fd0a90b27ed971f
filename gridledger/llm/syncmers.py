"""Document fingerprinting with closed syncmers.

Text is tokenized into units (words by default). A k-mer (``k`` consecutive units) is a closed
syncmer if its minimum-hash s-mer (``s`` consecutive units) is its first or last (Edgar,
"Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer itself, so
adjacent edits do not affect it, and a passage has the same anchors in every text that contains it.

About ``2 / (k - s + 1)`` of k-mers are selected, with at least one per ``2k - s - 1``-unit window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.llm.expressions import let

# Match words in chunks of up to 16 characters. CJK scripts lack spaces, so match single characters.
WORD_PATTERN = r"[^\s\u2E80-\uD7FF]{1,16}|\S"
CHARACTER_PATTERN = r"(?s)."

KMER_LENGTH = 6
SMER_LENGTH = 2


def fingerprint_documents(
    docs: DataFrame,
    text: ColumnOrName = "text",
    name: str = "anchors",
    k: int = KMER_LENGTH,
    s: int = SMER_LENGTH,
    unit: str = WORD_PATTERN,
) -> DataFrame:
    """Add a fingerprint column: an array of anchors with a ``position`` (in units) and ``hash``.

    ``unit`` is the tokenization regex. Texts too short to contain a syncmer fall back to
    character-level syncmers, with positions in characters. If there are still none (only possible
    below ``2k - s - 1`` characters), all units are hashed into a single anchor. Null and empty
    texts share the same single anchor. Long texts are processed in full, in linear time. An s-mer
    tied for the minimum hash counts as the minimum. Rows are processed independently, including
    duplicates, and an existing column called ``name`` is overwritten.
    """
    if not 0 < s < k - 1:
        raise ValueError("s must be positive and at least 2 less than k")

    def hash_units(pattern: str) -> Column:
        units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
        return F.transform(units, lambda x: F.xxhash64(x))

    def extract_syncmers(unit_hashes: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return F.xxhash64(
                *[unit_hashes[start + offset] for offset in range(length)]
            )

        def ngram_starts(length: int) -> Column:
            return F.sequence(F.lit(0), F.size(unit_hashes) - length)

        def find_syncmer_starts(smer_hashes: Column) -> Column:
            return F.filter(
                ngram_starts(k),
                lambda start: _is_closed_syncmer(smer_hashes, start, k - s),
            )

        starts = let(
            F.transform(ngram_starts(s), lambda start: hash_ngram(start, s)),
            find_syncmer_starts,
        )
        syncmers = F.transform(
            starts, lambda start: _build_anchor(start, hash_ngram(start, k))
        )
        syncmers_or_null = F.when(F.size(unit_hashes) >= k, syncmers)
        return let(
            syncmers_or_null, lambda anchors: F.when(F.size(anchors) > 0, anchors)
        )

    def build_fingerprint(unit_hashes: Column) -> Column:
        fallback = F.array(_build_anchor(F.lit(0), F.xxhash64(unit_hashes)))
        return F.coalesce(
            extract_syncmers(unit_hashes),
            let(hash_units(CHARACTER_PATTERN), extract_syncmers),
            fallback,
        )

    return docs.withColumn(name, let(hash_units(unit), build_fingerprint))


def likeness(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, ignoring positions."""
    hashes = anchors["hash"]
    other_hashes = other_anchors["hash"]
    return F.size(F.array_intersect(hashes, other_hashes)) / F.size(
        F.array_union(hashes, other_hashes)
    )


def find_shared_span(anchors: Column, other_anchors: Column) -> Column:
    """Return the span where one text overlaps another, or null if they share no anchors.

    ``first`` and ``last`` are the positions of the first and last shared anchors, using the first
    occurrence of each. ``shift`` is the first anchor's position in the other text minus ``first``.
    """

    def find_position(fingerprint: Column, anchor_hash: Column) -> Column:
        index = F.array_position(fingerprint["hash"], anchor_hash).cast("int")
        return F.get(fingerprint, index - 1)["position"]

    def build_span(shared_hashes: Column) -> Column:
        first = find_position(anchors, shared_hashes[0])
        return F.when(
            F.size(shared_hashes) > 0,
            F.struct(
                first.alias("first"),
                find_position(anchors, F.element_at(shared_hashes, -1)).alias("last"),
                (find_position(other_anchors, shared_hashes[0]) - first).alias("shift"),
            ),
        )

    return let(F.array_intersect(anchors["hash"], other_anchors["hash"]), build_span)


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""

    def format_anchor(anchor: Column) -> Column:
        return F.concat(
            anchor["position"].cast("string"), F.lit(":"), F.hex(anchor["hash"])
        )

    return F.array_join(F.transform(anchors, format_anchor), ",")


def _is_closed_syncmer(smer_hashes: Column, start: Column, last_offset: int) -> Column:
    interior_hashes = [smer_hashes[start + offset] for offset in range(1, last_offset)]
    interior_min = (
        F.least(*interior_hashes) if len(interior_hashes) > 1 else interior_hashes[0]
    )
    return F.least(smer_hashes[start], smer_hashes[start + last_offset]) <= interior_min


def _build_anchor(position: Column, anchor_hash: Column) -> Column:
    return F.struct(position.alias("position"), anchor_hash.alias("hash"))
