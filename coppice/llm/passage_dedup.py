"""Remove passages that already occur in an earlier document, using suffix arrays built column by column.

Column-wise construction suits many short strings, so documents are split into keyed fragments (see ``fragments``).
Documents are partitioned into blocks and keys into shards; each block-shard pair exchanges one message per step:

1. Blocks send their keys, and shards respond with those that occur more than once. No other fragment can repeat.
2. Blocks send the distinct fragments for these keys. Each shard builds one suffix index over the fragments it received,
   and reports for every window whether it also occurs in a document with a smaller id.
3. Blocks remove the bytes covered by those windows.

Fragments are deduplicated within each block before the shuffle. Fragments with a hot key are split into single windows,
which are partitioned by their own hashes. Hashes are only used for routing: the index compares the actual bytes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from coppice.functions.arrow import to_lists
from coppice.functions.columns import named
from coppice.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    hash_spans,
    sums,
)
from coppice.llm.fragments import (
    MAX_WIDTH,
    MIN_WIDTH,
    Distinct,
    copy_spans,
    split_into_fragments,
    window_counts,
)
from coppice.llm.suffix_index import private_folder, build_suffix_index
from coppice.llm.texts import sanitize_text
from coppice.operators.skew import min_shuffle_partitions
from coppice.session import get_shared_folder, ship_package

_ROW_OVERHEAD_BYTES = 64
_MIN_BLOCK_BYTES = 256 << 10
_BLOCKS_PER_TASK = 4
_SENTINEL_ID = np.iinfo(np.int64).max

_KEY_COUNTS_SCHEMA = "shard int, block int, keys array<int>, counts array<int>"
_FRAGMENTS_SCHEMA = (
    "shard int, block int, compressed binary, lengths array<short>, owners array<long>"
)
_RESPONSES_SCHEMA = (
    "block int, shard int, keys array<int>, is_crowded array<boolean>, repeats binary"
)
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _flatten_column(messages: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(messages[column]).to_numpy()


def _sizes(messages: pa.Table, column: str) -> np.ndarray:
    return pc.list_value_length(messages[column]).to_numpy()


def _build_responses(
    blocks: np.ndarray, shard: int, keys=None, is_hot_key=None, repeats=None
) -> pa.Table:
    """Build a shard's responses for either step. Both steps share one schema so their responses can be unioned."""
    types = {
        "keys": pa.list_(pa.int32()),
        "is_crowded": pa.list_(pa.bool_()),
        "repeats": pa.binary(),
    }
    values = dict(zip(types, (keys, is_hot_key, repeats)))
    payload = {
        name: pa.nulls(len(blocks), types[name]) if value is None else value
        for name, value in values.items()
    }
    return pa.table(
        {"block": blocks, "shard": np.full(len(blocks), shard, np.int32), **payload}
    )


def _find_repeats_with_index(
    strings: pa.Array, doc_ids: np.ndarray, width: int, work_folder: str
) -> np.ndarray:
    """Flag each ``width``-byte window that also occurs in a string with a smaller document id."""
    data, offsets = to_byte_buffer(strings)
    counts = window_counts(strings, width)
    window_by_offset = np.full(len(data), -1, np.int32)
    window_by_offset[concat_ranges(offsets[:-1], counts)] = np.arange(counts.sum())
    windows = []
    is_group_start = []
    rows_to_skip = len(counts)
    with private_folder(work_folder) as folder:
        for chunk in build_suffix_index(data, offsets, folder):
            window_ids, lcp = (
                window_by_offset[chunk.starts[rows_to_skip:]],
                chunk.common[rows_to_skip:],
            )
            rows_to_skip = max(0, rows_to_skip - len(chunk.starts))
            windows.append(window_ids[window_ids >= 0])
            is_group_start.append(lcp[window_ids >= 0] < width)
    windows = np.concatenate(windows)
    group_offsets = np.flatnonzero(np.concatenate([*is_group_start, [True]]))
    doc_ids = np.repeat(doc_ids, counts)[windows]
    is_repeat = np.empty(len(windows), bool)
    is_repeat[windows] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_repeat


def _find_shard_repeats(
    fragments: Distinct, width: int, work_folder: str
) -> np.ndarray:
    """Run ``_find_repeats_with_index`` on a shard, skipping fragments with a unique key as they share no windows."""
    _, counts, keys = split_into_fragments(*to_byte_buffer(fragments.strings), width)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    has_shared_key = np.bincount(key_indices)[key_indices] > 1
    is_repeat = np.zeros(counts.sum(), bool)
    if has_shared_key.any():
        strings = fragments.strings.filter(has_shared_key)
        doc_ids = fragments.owners[has_shared_key]
        is_repeat[np.repeat(has_shared_key, counts)] = _find_repeats_with_index(
            strings, doc_ids, width, work_folder
        )
    return is_repeat


def _remove_windows(block: pa.Table, window_starts: np.ndarray, width: int) -> pa.Table:
    """Remove the bytes covered by the given windows from the block's documents. ``window_starts`` must be ascending."""
    data, offsets = to_byte_buffer(block["text"].combine_chunks())
    is_span_start = np.ones(len(window_starts) + 1, bool)
    is_span_start[1:-1] = np.diff(window_starts) > width
    is_span_start[np.searchsorted(window_starts, offsets)] = True
    starts = window_starts[is_span_start[:-1]]
    ends = window_starts[is_span_start[1:]] + width
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned = from_byte_buffer(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    ).cast(pa.binary())
    removed = to_lists(spans, np.diff(span_offsets))
    return pa.table(
        {
            "doc_id": block["id"],
            "n_bytes": np.diff(offsets),
            "removed": removed,
            "kept": cleaned,
        }
    )


@dataclass(frozen=True)
class _OutgoingFragments:
    """A block's outgoing fragments, ordered by shard, with the mapping back to the block's own windows."""

    starts: np.ndarray
    counts: np.ndarray
    fragments: Distinct
    window_order: np.ndarray
    sent: Distinct
    shards: np.ndarray

    def repeated_windows(self, is_repeat: np.ndarray, width: int) -> np.ndarray:
        """Map the sent windows' repeat flags to the ascending byte offsets of the repeated windows in the block."""
        fragment_flags = np.empty(len(self.window_order), bool)
        fragment_flags[self.window_order] = self.sent.spread(is_repeat, width)
        return concat_ranges(self.starts, self.counts)[
            self.fragments.spread(fragment_flags, width)
        ]


@dataclass(frozen=True)
class _PassageDeduplicator:
    """Per-block and per-shard deduplication steps. Rows are sorted first so that task retries are deterministic."""

    width: int
    shard_count: int
    crowd: int
    work_folder: str

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.shard_count >> 32).astype(np.int64)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the shard id above the low 32 bits of the hash. Only the low bits are sent as the key."""
        return self._shards(hashes) << 32 | hashes.astype(np.uint32)

    def send_keys(self, block: pa.Table) -> pa.Table:
        keys = np.sort(
            self._keys(
                split_into_fragments(
                    *to_byte_buffer(block["text"].combine_chunks()), self.width
                )[2]
            )
        )
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        shard_offsets = run_offsets(keys >> 32)
        return pa.table(
            {
                "shard": (keys[shard_offsets[:-1]] >> 32).astype(np.int32),
                "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
                "keys": to_lists(keys.astype(np.int32), np.diff(shard_offsets)),
                "counts": to_lists(
                    np.diff(key_offsets).astype(np.int32), np.diff(shard_offsets)
                ),
            }
        )

    def answer_keys(self, messages: pa.Table) -> pa.Table:
        keys = _flatten_column(messages, "keys")
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_indices, _flatten_column(messages, "counts"))[
            key_indices
        ]
        sizes = sums(totals > 1, lengths_to_offsets(_sizes(messages, "keys")))
        columns = (
            to_lists(values[totals > 1], sizes)
            for values in (keys, totals > self.crowd)
        )
        return _build_responses(
            messages["block"].to_numpy(), messages["shard"][0].as_py(), *columns
        ).filter(sizes > 0)

    def _outbox(self, block: pa.Table, responses: pa.Table) -> _OutgoingFragments:
        data, offsets = to_byte_buffer(block["text"].combine_chunks())
        starts, counts, hashes = split_into_fragments(data, offsets, self.width)
        shards = np.repeat(
            responses["shard"].to_numpy().astype(np.int64), _sizes(responses, "keys")
        )
        key_indices = pc.index_in(
            self._keys(hashes),
            pa.array(
                shards << 32 | _flatten_column(responses, "keys").astype(np.uint32)
            ),
        )
        is_shared = key_indices.is_valid().to_numpy(zero_copy_only=False)
        starts = starts[is_shared]
        counts = counts[is_shared]
        hashes = hashes[is_shared]
        doc_ids = block["id"].fill_null(_SENTINEL_ID).to_numpy()
        fragment_doc_ids = np.repeat(doc_ids, np.diff(np.searchsorted(starts, offsets)))
        fragments = Distinct.of(
            copy_spans(data, starts, counts + self.width - 1), fragment_doc_ids
        )

        is_hot_key = _flatten_column(responses, "is_crowded")[
            key_indices.drop_null().to_numpy()[fragments.sources]
        ]
        n_windows = counts[fragments.sources]
        n_parts = np.where(is_hot_key, n_windows, 1)
        parent = np.repeat(np.arange(len(n_parts)), n_parts)
        part_windows = (n_windows // n_parts)[parent]
        part_hashes = hashes[fragments.sources][parent]
        data, offsets = to_byte_buffer(fragments.strings)
        part_starts = concat_ranges(offsets[:-1], n_parts)
        hot_parts = np.flatnonzero(is_hot_key[parent])
        part_hashes[hot_parts] = hash_spans(
            data, part_starts[hot_parts], np.full(len(hot_parts), self.width)
        )
        order = np.argsort(self._shards(part_hashes), kind="stable")
        strings = copy_spans(
            data, part_starts[order], part_windows[order] + self.width - 1
        )
        sent = Distinct.of(strings, fragments.owners[parent[order]])
        window_order = concat_ranges(
            lengths_to_offsets(part_windows)[order], part_windows[order]
        )
        return _OutgoingFragments(
            starts,
            counts,
            fragments,
            window_order,
            sent,
            self._shards(part_hashes[order[sent.sources]]),
        )

    def send_fragments(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        outgoing = self._outbox(_sort_block(block), responses)
        data, offsets = to_byte_buffer(outgoing.sent.strings)
        shard_offsets = run_offsets(outgoing.shards)
        texts = np.split(data, offsets[shard_offsets])[1:-1]
        return pa.table(
            {
                "shard": outgoing.shards[shard_offsets[:-1]].astype(np.int32),
                "block": pa.repeat(block["block"][0], len(texts)),
                "compressed": pa.array(
                    [pa.compress(text, "zstd", asbytes=True) for text in texts],
                    pa.binary(),
                ),
                "lengths": to_lists(
                    np.diff(offsets).astype(np.int16), np.diff(shard_offsets)
                ),
                "owners": to_lists(outgoing.sent.owners, np.diff(shard_offsets)),
            }
        )

    def answer_fragments(self, messages: pa.Table) -> pa.Table:
        offsets = lengths_to_offsets(_flatten_column(messages, "lengths"))
        message_offsets = lengths_to_offsets(_sizes(messages, "lengths"))
        payloads = zip(
            messages["compressed"].to_pylist(),
            np.diff(offsets[message_offsets]).tolist(),
        )
        data = np.frombuffer(
            b"".join(
                pa.decompress(payload, size, "zstd") for payload, size in payloads
            ),
            np.uint8,
        )
        fragments = Distinct.of(
            from_byte_buffer(data, offsets), _flatten_column(messages, "owners")
        )
        is_repeat = fragments.spread(
            _find_shard_repeats(fragments, self.width, self.work_folder), self.width
        )
        message_flags = np.split(
            is_repeat, offsets[message_offsets] - message_offsets * (self.width - 1)
        )[1:-1]
        repeats = pa.array([np.packbits(flags).tobytes() for flags in message_flags])
        return _build_responses(
            messages["block"].to_numpy(), messages["shard"][0].as_py(), repeats=repeats
        )

    def remove(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block = _sort_block(block)
        outgoing = self._outbox(block, responses.filter(responses["keys"].is_valid()))
        counts = sums(
            window_counts(outgoing.sent.strings, self.width),
            run_offsets(outgoing.shards),
        )
        bits, offsets = to_byte_buffer(
            responses.sort_by("shard")["repeats"].drop_null().combine_chunks()
        )
        is_repeat = np.unpackbits(bits).view(bool)[
            concat_ranges(8 * offsets[:-1], counts)
        ]
        return _remove_windows(
            block, outgoing.repeated_windows(is_repeat, self.width), self.width
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 << 20,
    crowd: int = 50_000,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte offsets ``[start,
    end)``, and the ``kept`` bytes, which may contain partial UTF-8 characters. Matches are found in the original input
    and never cross document boundaries; repeats within a document are preserved.

    Task memory is proportional to ``block_bytes``, or to the longest text if that is larger. A key with more than
    ``crowd`` fragments is treated as a hot key and distributed across all shards. Tasks write their index files under
    ``work_folder``, which defaults to the session's shared folder and must be a URI that pyarrow can open.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. An empty input returns an empty result.
    """
    if not MIN_WIDTH <= min_bytes <= MAX_WIDTH:
        raise ValueError(f"min_bytes must lie between {MIN_WIDTH} and {MAX_WIDTH}")
    spark = documents.sparkSession
    ship_package(spark)
    size_expr = F.sum(
        coalesce(octet_length(named(text_column)), lit(0)).cast("long")
        + _ROW_OVERHEAD_BYTES
    )
    total_bytes = documents.agg(size_expr).first()[0] or 1
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES),
    )
    n_partitions = max(
        min(n_blocks, min_shuffle_partitions(spark)),
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
    )
    dedup = _PassageDeduplicator(
        min_bytes, n_blocks, crowd, work_folder or get_shared_folder(spark).uri
    )

    def group_by_key(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions, key).groupBy(key)

    def group_into_blocks() -> GroupedData:
        texts = documents.select(
            named(id_column).cast("long"), sanitize_text(text_column)
        ).toDF("id", "text")
        return group_by_key(
            "block",
            texts.withColumn(
                "block", pmod(xxhash64("id", "text"), n_blocks).cast("int")
            ),
        )

    key_counts = group_into_blocks().applyInArrow(
        lambda block: dedup.send_keys(block), _KEY_COUNTS_SCHEMA
    )
    shared_keys = group_by_key("shard", key_counts).applyInArrow(
        lambda messages: dedup.answer_keys(messages), _RESPONSES_SCHEMA
    )
    with_shared_keys = group_into_blocks().cogroup(group_by_key("block", shared_keys))
    fragments = with_shared_keys.applyInArrow(
        lambda block, responses: dedup.send_fragments(block, responses),
        _FRAGMENTS_SCHEMA,
    )
    repeats = group_by_key("shard", fragments).applyInArrow(
        lambda messages: dedup.answer_fragments(messages), _RESPONSES_SCHEMA
    )
    with_responses = group_into_blocks().cogroup(
        group_by_key("block", shared_keys.union(repeats))
    )
    return with_responses.applyInArrow(
        lambda block, responses: dedup.remove(block, responses), _CLEANED_SCHEMA
    )
