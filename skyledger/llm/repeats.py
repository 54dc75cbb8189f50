"""Cross-document deduplication of repeated spans, using fixed-size blocks as anchors.

Every document is split into non-overlapping reference blocks of half the minimum span length, so that
each repeated span contains a whole block of its source.

1. The blocks are indexed, and a rolling window at every word of the corpus probes that index.
2. Each hit is extended left and right into every minimum-length span that contains it. Extensions
   are matched by fingerprint rather than pairwise, so the cost of an anchor is linear, not quadratic,
   in the number of documents that share it.
3. Extensions that also occur in an earlier document are merged into maximal spans and removed.

Documents are hash-partitioned into groups of bounded size, and the index into the same number of buckets.
A group emits each fingerprint once, packed into one payload per bucket. Group size grows with the square root
of the corpus size, so payloads stay large and a span common to every group is still a small part of its bucket.
The text is shuffled once, and all three steps reuse that shuffle, splitting it into words one batch at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.text import named
from skyledger.llm.arrays import (
    HashLookup,
    counts_to_offsets,
    offsets_to_run_ids,
    find_run_offsets,
)
from skyledger.llm.batches import (
    Columns,
    resolve_arrow_schema,
    records_to_binary,
    add_package_to_worker_path,
    binary_to_records,
    slice_texts,
    to_valid_utf8,
)
from skyledger.llm.words import Words

MIN_GROUP_BYTES = 4 << 20
MAX_GROUP_BYTES = 160 << 20
_TEXT_BYTES_PER_SHUFFLE_RECORD = 256
_ROW_BYTES = 64
_BUCKET_BASE = 0xD6E8FEB86659FD93

# A probe packs 30 bits of an anchor's hash above two flag bits. A hash collision only costs a failed extension.
_PROBE_DTYPE = np.dtype("<u4")
_IS_BLOCK, _RECURS, _FLAGS = 1, 2, 3
_EXTENSION_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("first_id", "<i8"), ("recurs", "?")]
)

_BUCKET_PAYLOAD_SCHEMA = "group int, bucket int, records binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, source_id: long>>"
)


def cut_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    carry: Column | None = None,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Remove every span of ``min_words`` or more words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Spans are matched against the
    original input by 64-bit fingerprint, within buckets assigned by a second hash. A task needs about five
    times its group's text size in memory, or twelve if all of it is duplicated; ``max_group_bytes`` limits that.

    Returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words`` before removal,
    ``n_removed``, ``repeats`` (the maximal word ranges removed, end exclusive, each with the earliest
    document that contains part of it) and ``carried``, the value of ``carry``. Other columns are ignored.

    Null, empty and short texts are returned unchanged, as are spans repeated only within one document.
    Rows that share an id are all returned and are not deduplicated against each other. Rows with a null id
    are dropped. Long texts are not split, and empty input gives an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    valid_docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8("text").alias("text"),
        (F.lit(None).cast("boolean") if carry is None else carry).alias("carried"),
    )
    total_bytes = (
        valid_docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    group_bytes = min(
        max(math.isqrt(total_bytes * _TEXT_BYTES_PER_SHUFFLE_RECORD), MIN_GROUP_BYTES),
        max_group_bytes,
    )
    search = _AnchorSearch(
        min_words,
        max(
            math.ceil(total_bytes / group_bytes),
            4 * spark.sparkContext.defaultParallelism,
        ),
    )
    keyed_docs = valid_docs.withColumn(
        "group", F.pmod(F.xxhash64("doc_id"), F.lit(search.buckets)).cast("int")
    )

    def group_docs():
        return keyed_docs.toDF(*keyed_docs.columns).groupBy("group")

    probes = group_docs().applyInArrow(
        lambda group: search.probes(group), _BUCKET_PAYLOAD_SCHEMA
    )
    hits = probes.groupBy("bucket").applyInArrow(_hits, _BUCKET_PAYLOAD_SCHEMA)
    extensions = (
        group_docs()
        .cogroup(hits.groupBy("group"))
        .applyInArrow(
            lambda left, right: search.extend(left, right), _BUCKET_PAYLOAD_SCHEMA
        )
    )
    duplicates = extensions.groupBy("bucket").applyInArrow(
        _confirm_duplicates, _BUCKET_PAYLOAD_SCHEMA
    )
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), valid_docs.schema["carried"]]
    )
    arrow_schema = resolve_arrow_schema(schema)
    return (
        group_docs()
        .cogroup(duplicates.groupBy("group"))
        .applyInArrow(lambda left, right: search.cut(left, right, arrow_schema), schema)
    )


def deduplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Apply :func:`cut_repeated_spans` to the documents, preserving all their columns.

    Documents with every word removed are dropped. ``n_chars``, if present, is recomputed for modified texts.
    """
    field_aliases = {
        name: f"c{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    deduplicated_docs = cut_repeated_spans(
        docs,
        min_words,
        carry=F.struct(
            *(named(name).alias(field) for name, field in field_aliases.items())
        ),
    )
    is_modified = F.col("n_removed") > 0
    columns = {
        name: (
            F.col("carried")[field_aliases[name]]
            if name in field_aliases
            else F.col("text")
        )
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    retained_docs = deduplicated_docs.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """The probe, extension and removal stages that run on each group of documents."""

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probes(self, group: pa.Table) -> pa.Table:
        """Return the group's distinct rolling windows, flagging reference blocks and duplicates within the group."""
        anchors = np.concatenate(
            [self._flagged_anchors(words) for _, words in _iter_word_batches(group)]
        )
        anchors.sort()
        is_last = np.ones(len(anchors), bool)
        is_last[:-1] = (anchors[:-1] ^ anchors[1:]) > _FLAGS
        anchors[1:][~is_last[:-1]] |= _RECURS
        anchors = anchors[is_last]
        return _pack_by_bucket(group, anchors >> 32, anchors.astype(_PROBE_DTYPE))

    def extend(self, group: pa.Table, hits: pa.Table) -> pa.Table:
        """Return the distinct ``min_words`` spans around the group's hits, each with its smallest document id."""
        anchor_lookup = _build_anchor_lookup(hits)
        candidate_spans = (
            self._runs_around(batch, words, anchor_lookup)
            for batch, words in _iter_word_batches(group)
        )
        extensions, buckets = _deduplicate_extensions(
            *map(np.concatenate, zip(*candidate_spans))
        )
        order = np.lexsort((extensions["first_id"], buckets))
        return _pack_by_bucket(group, buckets[order], extensions.take(order))

    def cut(
        self, group: pa.Table, duplicates: pa.Table, arrow_schema: pa.Schema
    ) -> pa.Table:
        """Return the group's documents with their maximal repeated spans removed."""
        extensions, _ = binary_to_records(duplicates["records"], _EXTENSION_DTYPE)
        order = np.argsort(extensions["fingerprint"])
        duplicate_lookup = HashLookup(extensions["fingerprint"][order])
        first_ids = extensions["first_id"][order]
        results = (
            self._shortened(batch, words, duplicate_lookup, first_ids)
            for batch, words in _iter_word_batches(group)
        )
        return pa.concat_tables(
            pa.table(result, schema=arrow_schema) for result in results
        )

    def _flagged_anchors(self, words: Words) -> np.ndarray:
        starts, anchors = self._anchors(words)
        is_block = (
            starts - words.bounds[words.text_of[starts]]
        ) % self.block_words == 0
        return anchors << 2 | is_block.astype(np.uint64) * _IS_BLOCK

    def _runs_around(
        self, batch: pa.Table, words: Words, anchor_lookup: HashLookup
    ) -> tuple[np.ndarray, ...]:
        """Return the fingerprint, document id and bucket of every ``min_words`` span containing a matched anchor."""
        starts, anchors = self._anchors(words)
        is_hit = np.zeros(len(words.hashes), bool)
        is_hit[starts[anchor_lookup.find(anchors)[0]]] = True
        cumulative_hits = counts_to_offsets(is_hit)
        starts, fingerprints = words.grams(self.min_words)
        contains_hit = (
            cumulative_hits[starts + self.min_words - self.block_words + 1]
            > cumulative_hits[starts]
        )
        starts = starts[contains_hit]
        buckets = self._bucket(words.span_hashes(starts, self.min_words, _BUCKET_BASE))
        return (
            fingerprints[contains_hit],
            batch["doc_id"].to_numpy()[words.text_of[starts]],
            buckets.astype(np.int32),
        )

    def _shortened(
        self,
        batch: pa.Table,
        words: Words,
        duplicate_lookup: HashLookup,
        first_ids: np.ndarray,
    ) -> Columns:
        starts, ends, source_ids = self._maximal_repeats(
            words, batch["doc_id"].to_numpy(), duplicate_lookup, first_ids
        )
        row_indices = words.text_of[starts]
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        spans = [
            starts - words.bounds[row_indices],
            ends - words.bounds[row_indices],
            source_ids,
        ]
        return {
            "doc_id": batch["doc_id"],
            "text": _remove_word_ranges(
                batch["text"], words, starts, ends, span_offsets
            ),
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(ends - starts)[span_offsets]),
            "repeats": pa.ListArray.from_arrays(
                span_offsets,
                pa.StructArray.from_arrays(spans, ["start", "end", "source_id"]),
            ),
            "carried": batch["carried"],
        }

    def _maximal_repeats(
        self,
        words: Words,
        doc_ids: np.ndarray,
        duplicate_lookup: HashLookup,
        first_ids: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Merge overlapping or adjacent duplicate spans, and return their starts, ends and earliest source ids."""
        starts, fingerprints = words.grams(self.min_words)
        match_indices, lookup_indices = duplicate_lookup.find(fingerprints)
        starts = starts[match_indices]
        source_ids = first_ids[lookup_indices]
        has_earlier_source = source_ids < doc_ids[words.text_of[starts]]
        starts = starts[has_earlier_source]
        source_ids = source_ids[has_earlier_source]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.min_words) | (
            np.diff(words.text_of[starts]) > 0
        )
        run_offsets = np.flatnonzero(is_boundary)
        return (
            starts[run_offsets[:-1]],
            starts[run_offsets[1:] - 1] + self.min_words,
            np.minimum.reduceat(source_ids, run_offsets[:-1]),
        )

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-sized window's start index and anchor key (its bucket packed above 30 hash bits)."""
        starts, hashes = words.grams(self.block_words)
        return starts, self._bucket(hashes) << 30 | (hashes & 0xFFFFFFFF) >> 2

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.buckets >> 32


def _iter_word_batches(group: pa.Table) -> Iterator[tuple[pa.Table, Words]]:
    for batch_slice in slice_texts(group["text"]):
        yield group[batch_slice], Words.exact(group["text"][batch_slice])


def _build_anchor_lookup(hits: pa.Table) -> HashLookup:
    probes, offsets = binary_to_records(hits["records"], _PROBE_DTYPE)
    buckets = np.repeat(hits["bucket"].to_numpy().astype(np.uint64), np.diff(offsets))
    return HashLookup(np.sort(buckets << 30 | probes >> 2))


def _deduplicate_extensions(
    fingerprints: np.ndarray, doc_ids: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one extension record per distinct fingerprint, along with its bucket."""
    order = np.argsort(fingerprints)
    run_starts = find_run_offsets(fingerprints[order])[:-1]
    doc_ids = doc_ids[order]
    order = order[run_starts]
    extensions = np.empty(len(run_starts), _EXTENSION_DTYPE)
    extensions["fingerprint"] = fingerprints[order]
    extensions["first_id"] = np.minimum.reduceat(doc_ids, run_starts)
    extensions["recurs"] = (
        np.maximum.reduceat(doc_ids, run_starts) > extensions["first_id"]
    )
    return extensions, buckets[order]


def _hits(parcels: pa.Table) -> pa.Table:
    """Return the probes in one index bucket that match a reference block and occur more than once."""
    probes, offsets = binary_to_records(parcels["records"], _PROBE_DTYPE)
    anchors = (probes >> 2).astype(np.uint64)
    block_lookup = HashLookup(np.sort(anchors[probes & _IS_BLOCK > 0]))
    match_indices, block_indices = block_lookup.find(anchors)
    occurrences = np.bincount(block_indices, 1 + (probes[match_indices] & _RECURS > 0))
    return _pack_by_group(
        parcels, offsets, probes, match_indices[occurrences[block_indices] > 1]
    )


def _confirm_duplicates(parcels: pa.Table) -> pa.Table:
    """Find the smallest document id per extension in one bucket, and return it to groups with a later occurrence."""
    extensions, offsets = binary_to_records(parcels["records"], _EXTENSION_DTYPE)
    order = np.argsort(extensions["fingerprint"])
    run_offsets = find_run_offsets(extensions["fingerprint"][order])
    resolved = extensions.copy()
    resolved["first_id"][order] = np.minimum.reduceat(
        extensions["first_id"][order], run_offsets[:-1]
    )[offsets_to_run_ids(run_offsets)]
    has_duplicate = extensions["recurs"] | (
        resolved["first_id"] < extensions["first_id"]
    )
    return _pack_by_group(parcels, offsets, resolved, np.flatnonzero(has_duplicate))


def _pack_by_bucket(
    group: pa.Table, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a group's records into one row per bucket. The records must be sorted by bucket."""
    offsets = find_run_offsets(buckets)
    group_ids = pa.repeat(group["group"][0], len(offsets) - 1)
    return pa.table(
        {
            "group": group_ids,
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "records": records_to_binary(records, offsets),
        }
    )


def _pack_by_group(
    parcels: pa.Table,
    offsets: np.ndarray,
    records: np.ndarray,
    selected_indices: np.ndarray,
) -> pa.Table:
    """Pack the selected records into one row per source group."""
    offsets = np.searchsorted(selected_indices, offsets)
    payloads = parcels.select(["group", "bucket"]).append_column(
        "records", records_to_binary(records[selected_indices], offsets)
    )
    return payloads.filter(np.diff(offsets) > 0)


def _remove_word_ranges(
    texts: pa.ChunkedArray,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> list[bytes | None]:
    """Remove the given word ranges and their trailing whitespace from the texts."""
    result = texts.cast(pa.large_binary()).to_pylist()
    word_offsets = np.append(words.starts, len(words.data))
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        text_start = words.text_starts[row]
        retained_ranges = zip(
            [0, *(word_offsets[ends[row_spans]] - text_start)],
            [*(words.starts[starts[row_spans]] - text_start), None],
        )
        result[row] = b"".join(
            [result[row][start:stop] for start, stop in retained_ranges]
        )
    return result
