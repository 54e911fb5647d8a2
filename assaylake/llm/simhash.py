"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import make_batch_function, map_bytes, pack_row, unpack_row
from assaylake.llm.hamming_trie import find_hamming_edges
from assaylake.operators.graphs import connected_components
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, np.int32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    return map_bytes(
        make_batch_function(lambda value: _simhash(value, shingle_words)),
        text,
        "bigint",
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    version = F.xxhash64("text").alias("version")
    return materialize(
        docs.select(
            "doc_id", version, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the id and version of its group's representative document, ``first``.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparisons.
    """
    sort_key = F.expr("struct(doc_id IS NULL AS nameless, doc_id, version)")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    grouped = distinct_fingerprints.join(
        components.withColumnRenamed("member", "fingerprint"), "fingerprint", "left"
    ).selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    representatives = grouped.groupBy("root").agg(F.min("first").alias("first"))
    return skew_join(grouped.drop("first"), representatives, ["root"], "inner").drop(
        "root"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component, or null if all its ids are null. Blank texts form one group.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _find_group_representatives(fingerprints, max_distance).selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    return skew_join(fingerprints, groups, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group. Exactly one is kept, even with null ids or duplicate rows."""
    join_keys = ["doc_id", "version"]
    fingerprints = _compute_fingerprints(docs, shingle_words)
    rows_per_key = fingerprints.groupBy(*join_keys, "fingerprint").count()
    # List only the keys with rows to drop. If there are few, Spark broadcasts them and no text is shuffled.
    duplicate_keys = materialize(
        skew_join(
            rows_per_key,
            _find_group_representatives(fingerprints, max_distance),
            ["fingerprint"],
            "inner",
        )
        .withColumn(
            "stays", F.expr("doc_id <=> first.doc_id AND version = first.version")
        )
        .filter("NOT stays OR count > 1")
        .select(*join_keys, "stays")
    )
    rows = pack_row(docs, "doc_id", F.xxhash64("text").alias("version"))
    deduplicated = skew_join(rows, duplicate_keys, join_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("stays")
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            skew_join(
                rows, repeated_representatives, join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return unpack_row(deduplicated)
