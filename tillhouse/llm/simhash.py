"""Near-duplicate document detection using SimHash and a distributed Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into blocks of bounded size. A block's root
is the bit pattern its fingerprints share; the tree below it is built by the task that processes the
block (see ``gray_index``). Each fingerprint probes its own block, and a later block only if that
block's root is within the Hamming distance threshold.

On its own, this would replicate each fingerprint to about log(blocks)^distance blocks. But when
split into ``distance + 1`` bands of bits, two matching fingerprints must agree on at least one
band. The index is therefore built once per band, with that band rotated into the prefix, and a
search also prunes any node whose prefix differs. Almost every search then stays within its own
block, and a large cluster of similar fingerprints spans several blocks instead of skewing one task.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import apply_text_kernel, salted_left_join
from tillhouse.llm.gray_index import GrayIndex, find_connected_components
from tillhouse.operators.components import connected_components
from tillhouse.operators.merge import first_per_key
from tillhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK_SIZE = 500_000

# Maximum shingles per batch, so that the 16-bit vote counters cannot overflow.
_VOTES_PER_BATCH = 65_535
# A Gray code's rank is the prefix XOR of its bits. Flipping the sign bit gives unsigned sort order.
_GRAY_RANK_SQL = """aggregate(
    array(1, 2, 4, 8, 16, 32), code, (bits, step) -> bits ^ shiftrightunsigned(bits, step)
) ^ shiftleft(1L, 63)"""


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a bigint.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. Text shorter than ``shingle_words``
    words forms a single shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_text_kernel(compute_fingerprints, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest doc id. Texts are read once, in full, and never shuffled. Null and
    empty texts share fingerprint 0. Duplicate rows are preserved. Rows with a null id are grouped
    but never supply the label. Empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance, block_size)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like ``find_near_duplicate_groups``, for materialized ``doc_id``, ``fingerprint`` rows."""
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        _find_near_duplicate_edges(distinct, max_distance, block_size)
    )
    members = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    members = materialize(
        members.selectExpr(
            "fingerprint", "first_id", "nvl(component, fingerprint) AS component"
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = salted_left_join(
        members, component_ids, "component", spread_by="fingerprint"
    )
    groups = salted_left_join(fingerprints, labeled, "fingerprint", spread_by="doc_id")
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are all
    kept. Only ids with rows to drop are materialized for the join. If Spark can broadcast them, the
    texts are not shuffled; otherwise they are shuffled once.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id <> component_id) AS dropped"),
        F.count("*").alias("copies"),
    )
    duplicate_ids = materialize(id_stats.filter("dropped OR copies > 1").drop("copies"))
    flagged = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left"
    )
    deduped = flagged.filter("dropped IS NULL")
    if not duplicate_ids.filter("NOT dropped").isEmpty():
        order_by = ["row.text", F.to_json("row")]
        deduped = deduped.union(
            first_per_key(flagged.filter("NOT dropped"), ["doc_id"], order_by)
        )
    return deduped.select("row.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _VOTES_PER_BATCH].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _find_near_duplicate_edges(
    distinct: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return at most one edge per search, preserving the connectivity of all matching pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    num_bands = max_distance + 1
    band_bits = 64 // num_bands
    shift = f"(turn * {band_bits})"
    entries = (
        distinct.selectExpr(
            "fingerprint", f"explode(sequence(0, {max_distance})) AS turn"
        )
        .withColumn(
            "code",
            F.expr(f"(fingerprint << {shift}) | (fingerprint >>> (64 - {shift}))"),
        )
        .withColumns(
            {
                "rank": F.expr(_GRAY_RANK_SQL),
                "front": F.expr(f"code >>> {64 - band_bits}"),
            }
        )
    )
    blocks = entries.repartitionByRange(
        distinct.count() * num_bands // block_size + 1, "turn", "rank"
    )
    entries = materialize(blocks.withColumn("block", F.spark_partition_id()))

    # Codes with the same prefix are contiguous in Gray order, so in a later block they come first.
    roots = entries.groupBy("turn", F.col("block").alias("later_block")).agg(
        F.min_by("front", "rank").alias("front"),
        F.bit_and("code").alias("bits"),
        F.expr("bit_and(code) | ~bit_or(code)").alias("mask"),
    )
    cross_block_probes = entries.join(roots, ["turn", "front"]).filter(
        f"later_block > block AND bit_count((code ^ bits) & mask) <= {max_distance}"
    )
    columns = ("turn", "rank", "code", "fingerprint")
    probes = entries.selectExpr("block", *columns, "false AS visiting").union(
        cross_block_probes.selectExpr("later_block", *columns, "true")
    )
    prefix_mask = (1 << 64) - (1 << (64 - band_bits))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("visiting", "ascending"), ("rank", "ascending")])
        codes = block["code"].to_numpy().view(np.uint64)
        index = GrayIndex(codes[~block["visiting"].to_numpy()])
        representatives = find_connected_components(
            len(codes), index.search(codes, max_distance, prefix_mask)
        )
        linked = np.flatnonzero(representatives != np.arange(len(codes)))
        fingerprints = block["fingerprint"].to_numpy()
        return pa.table(
            {
                "source": fingerprints[linked],
                "target": fingerprints[representatives[linked]],
            }
        )

    return probes.groupBy("block", "turn").applyInArrow(
        search_block, "source bigint, target bigint"
    )
