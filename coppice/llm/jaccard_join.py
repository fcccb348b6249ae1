"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with the same n-gram set are collapsed into one node.
2. Nodes are shuffled on their band hashes; those that share a bucket are candidates.
3. Candidates are partitioned into blocks of bounded size, co-locating near-duplicates. Each candidate is replicated to
   one tile (a pair of blocks) for every block it shares a bucket with, so a skewed bucket is spread over many tasks and
   a pair that shares many buckets is still compared only once. Texts are shuffled in compressed chunks, in which a
   near-duplicate takes little more space than its edits.
4. Each tile compares its nodes' full n-gram sets and emits link counts and a spanning forest instead of pairs.

Words are split on ASCII whitespace and lowercased. Only the texts of candidates are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from coppice.functions.columns import named
from coppice.llm.arrays import run_offsets
from coppice.llm.bloom import BloomFilter
from coppice.llm.components import LINK_COUNTS_SCHEMA, LinkAccumulator, with_components
from coppice.llm.exact_dedup import deduplicate_by_key
from coppice.llm.minhash import SKETCH_TYPE, Banding, InvertedSets, sketch
from coppice.llm.texts import sanitize_text, with_arrow_column
from coppice.operators.skew import salted_join, spread, min_shuffle_partitions
from coppice.session import checkpoint, scratch_folder
from coppice.sources.location import Location

_CHUNKS_PER_BLOCK = 16
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    A pair exactly at ``threshold`` is found with probability ``recall``; the probability is higher for more similar
    pairs. Blocks contain about ``block_nodes`` nodes or ``block_ngrams`` n-grams, which bounds memory usage per task.
    """

    words_per_ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_nodes: int = 2048
    block_ngrams: int = 1 << 20

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _compute_sketches(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    n = settings.words_per_ngram
    banding = settings.banding
    sketches = with_arrow_column(
        spread(texts),
        "sketch",
        SKETCH_TYPE,
        lambda batch: sketch(batch, n, banding),
        col("text"),
    )
    return sketches.select("id", xxhash64("text").alias("text_hash"), "sketch.*")


def _nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct n-gram set, identified by its smallest document id."""
    canonical = F.min(
        struct(col("id").alias("node"), "text_hash", "size", "bands")
    ).alias("first")
    return (
        sketches.groupBy("set_key")
        .agg(canonical, count("*").alias("copies"))
        .select("set_key", "first.*", "copies")
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for buckets with multiple nodes, with the smallest node id as ``leader``."""
    members = nodes.select(explode("bands").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return salted_join(
        members,
        buckets.filter(col("size") > 1).drop("size"),
        ["bucket"],
        "inner",
        "node",
    )


def _assign_blocks(
    members: DataFrame, nodes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Assign each candidate a ``block`` and a chunk (the ``parcel`` column).

    Candidates with the same minimum ``leader`` are hash-partitioned across as few blocks and chunks as needed.
    """
    leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
    candidates = leaders.join(
        nodes.select("node", "text_hash", "size", "copies"), "node"
    )
    block_fraction = greatest(
        col("size") / settings.block_ngrams, lit(1 / settings.block_nodes)
    )
    # Decimal sums are order-independent, so a retried task assigns the same blocks.
    num_chunks = (
        ceil(F.sum(block_fraction.cast("decimal(18,9)")) * _CHUNKS_PER_BLOCK)
        .cast("long")
        .alias("parcels")
    )
    joined = salted_join(
        candidates,
        candidates.groupBy("leader").agg(num_chunks),
        ["leader"],
        "inner",
        "node",
        members,
    )
    chunk_id = pmod(xxhash64("node"), "parcels")
    block_id = xxhash64("leader", floor(chunk_id / _CHUNKS_PER_BLOCK))
    return joined.select(
        "node", "text_hash", "copies", block_id.alias("block"), chunk_id.alias("parcel")
    )


def _with_partner_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a ``partners`` column to ``blocks``, listing the blocks that share a bucket with each candidate."""
    bucket_blocks = (
        members.join(blocks, "node")
        .groupBy("bucket")
        .agg(array_sort(collect_set("block")).alias("blocks"))
    )
    partners = (
        salted_join(members, bucket_blocks, ["bucket"], "inner", "node")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_set("blocks"))).alias("partners"))
    )
    return blocks.join(partners, "node")


def _build_tile_chunks(nodes: pa.Table) -> pa.Table:
    """Serialise one chunk of a block into one row per tile, holding that tile's nodes as compressed Arrow IPC."""
    partners = pc.list_flatten(nodes["partners"]).to_numpy()
    order = np.argsort(partners, kind="stable")
    runs, payloads = run_offsets(partners[order]), []
    for node_indices in np.split(
        pc.list_parent_indices(nodes["partners"]).to_numpy()[order], runs[1:-1]
    ):
        rows = nodes.select(["node", "copies", "text"]).take(node_indices)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(rows)
        payloads.append(sink.getvalue().to_pybytes())
    partners = partners[order[runs[:-1]]]
    block = np.full(len(payloads), nodes["block"][0].as_py())
    tile_keys = {
        "low": np.minimum(block, partners),
        "high": np.maximum(block, partners),
    }
    return pa.table({**tile_keys, "block": block, "content": payloads})


def _verify_tile(chunks: pa.Table, settings: JaccardSettings) -> pa.Table:
    def read_block(block: pa.Scalar) -> pa.Table:
        payloads = chunks.filter(pc.equal(chunks["block"], block))["content"]
        return pa.concat_tables(
            pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
        )

    blocks = [read_block(block) for block in chunks["block"].unique()]
    ngram_sets = [
        InvertedSets.of(table["text"].combine_chunks(), settings.words_per_ngram)
        for table in blocks
    ]
    nodes = pa.concat_tables(blocks)
    overlaps = ngram_sets[0].overlaps(ngram_sets[-1])
    accumulator = LinkAccumulator(nodes["node"].to_numpy(), nodes["copies"].to_numpy())
    columns = np.arange(len(nodes) - len(blocks[-1]), len(nodes))
    for rows in np.split(
        np.arange(len(overlaps)), range(_ROWS_PER_BATCH, len(overlaps), _ROWS_PER_BATCH)
    ):
        similarities = overlaps[rows] / (
            ngram_sets[0].sizes[rows, None] + ngram_sets[-1].sizes - overlaps[rows]
        )
        accumulator.add(
            rows,
            columns,
            (similarities >= settings.threshold) & (rows[:, None] < columns),
        )
    return pa.table(accumulator.columns())


def _verify_candidates(
    routes: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    candidates, _ = BloomFilter.of_all(routes, xxhash64("node")).split(
        texts, xxhash64("id")
    )
    join_keys = ["node", "text_hash"]
    num_partitions = min_shuffle_partitions(texts.sparkSession)
    candidates = (
        candidates.select("id", xxhash64("text"), "text")
        .toDF(*join_keys, "text")
        .dropDuplicates(join_keys)
    )
    by_chunk = (
        candidates.join(routes, join_keys)
        .repartition(num_partitions, "block", "parcel")
        .groupBy("block", "parcel")
    )
    chunks = by_chunk.applyInArrow(
        _build_tile_chunks, "low long, high long, block long, content binary"
    )
    by_tile = chunks.repartition(num_partitions, "low", "high").groupBy("low", "high")
    return by_tile.applyInArrow(
        lambda tile: _verify_tile(tile, settings), LINK_COUNTS_SCHEMA
    )


def _cluster_texts(
    texts: DataFrame, settings: JaccardSettings, folder: Location
) -> DataFrame:
    sketches = (folder / "sketches").save(_compute_sketches(texts, settings))
    nodes = (folder / "nodes").save(_nodes(sketches))
    members = (folder / "members").save(_get_bucket_members(nodes))
    blocks = (folder / "blocks").save(_assign_blocks(members, nodes, settings))
    routes = (folder / "routes").save(_with_partner_blocks(members, blocks))
    link_counts = (folder / "tallies").save(_verify_candidates(routes, texts, settings))
    document_nodes = salted_join(
        sketches.select("id", "set_key"),
        nodes.select("set_key", "node", "copies"),
        ["set_key"],
        "inner",
        "id",
    )
    return with_components(
        (folder / "rows").save(document_nodes.drop("set_key")), link_counts
    )


def jaccard_join(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each input row.

    Rows are linked if their similarity is at least the threshold. ``n_links`` counts the other rows linked directly,
    ``class_id`` is the smallest id in the connected component, and ``kept`` marks the row with that id.

    Texts are never truncated. A text with fewer words than an n-gram is treated as a single n-gram, so it only matches
    texts with the same words. Null, empty and blank texts are duplicates of each other, as are repeated rows. Different
    texts with the same id share their cluster and their links to other texts. A row with a null id has no links or
    cluster and is kept. Empty input returns an empty result.
    """
    texts = documents.select(
        named(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    with scratch_folder(documents.sparkSession) as folder:
        clusters = _cluster_texts(
            texts.filter("id IS NOT NULL"), settings, folder
        ).select("id", "component", "n_links")
        clusters = checkpoint(clusters).union(
            texts.filter("id IS NULL").selectExpr("id", "id", "0L")
        )
    return clusters.toDF("doc_id", "class_id", "n_links").withColumn(
        "kept", expr("doc_id <=> class_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full row with the smallest id in each ``jaccard_join`` cluster, plus all rows without links.

    A Bloom filter of the linked ids lets nearly all other rows skip the shuffle.
    """
    linked = jaccard_join(documents, settings, id_column, text_column).filter(
        col("n_links") > 0
    )
    document_id = named(id_column).cast("long")
    candidates, unique = BloomFilter.of_all(linked, xxhash64("doc_id")).split(
        documents, xxhash64(document_id)
    )
    packed = candidates.select(
        document_id.alias("doc_id"), struct(*map(named, documents.columns)).alias("row")
    )
    flagged = salted_join(
        packed, linked.select("doc_id", "kept").distinct(), ["doc_id"], "left", "doc_id"
    )
    canonical_rows = deduplicate_by_key(
        flagged.filter("kept").select("row.*"), document_id, id_column
    )
    return unique.union(flagged.filter("kept IS NULL").select("row.*")).union(
        canonical_rows
    )
