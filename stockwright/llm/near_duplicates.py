"""Near-duplicate detection using a chosen-path similarity join on word shingles.

1. Collapse documents with identical shingle sets into one member, so exact duplicates add no
   further cost.
2. Assign members to buckets (the tree nodes of a `Forest`). Skip members that share no bucket.
3. Compare each remaining member with the anchors (central members) of its buckets. This links any
   number of near duplicates into one cluster (`family`) with a linear number of comparisons.
4. Compare all pairs in buckets with few members outside their largest cluster, first on sketches
   and then on the full sets. Split larger buckets further.
5. Of the candidate pairs that pass the sketch filter, verify a spanning forest of the closest ones
   first. Generate the rest only where one of those fails and their members are still unconnected.

Only ids pass through the trees, and shingles are recomputed only for candidate texts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm import buckets
from stockwright.llm.chosen_path import Forest
from stockwright.llm.columnar import Ragged, map_slices, slices, make_struct_array
from stockwright.llm.frames import with_struct_fields
from stockwright.llm.linkage import find_components, spanning_edge_flags
from stockwright.llm.words import shingle_sets
from stockwright.operators.joins import union_by_name
from stockwright.sources.scratch import materialize, release, row_count

_SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
_PARITY_BITS = 4096
# Texts are much larger than sketches, so split each tile into this many blocks per axis before
# joining the texts.
_TEXT_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the integer id, n_shingles, component_id and kept for each input row.

    Each document is represented by the set of 64-bit hashes of its shingles, after ASCII
    lowercasing. A text shorter than `shingle_words` is a single shingle. Two documents are linked
    if the Jaccard similarity of their full sets is greater than or equal to `forest.threshold`.
    component_id is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words have an empty set and are never linked. Rows with a null id
    are not linked either; they get a null component_id and are kept. Duplicate rows get the same
    result, and different texts that share an id may merge their groups. Texts are never truncated,
    other columns are ignored, and empty input returns an empty result.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    sketch = map_slices(
        "text",
        lambda texts: _compute_sketches(texts, shingle_words, forest),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(with_struct_fields(docs, sketch).drop("text"))
    members = materialize(
        sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("id").alias("member"))
    )
    groups = members.join(
        _find_duplicate_components(docs, members, shingle_words, forest),
        "member",
        "left",
    ).select("fingerprint", F.coalesce("component", "member").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with their columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    groups = group_near_duplicates(docs, id_col, text_col, **options)
    flagged_ids = materialize(
        groups.groupBy(F.col(id_col).alias("id"))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    unique_docs = docs.join(
        flagged_ids, docs[id_col].eqNullSafe(flagged_ids["id"]), "left_anti"
    )
    repeated_ids = flagged_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, docs[id_col].eqNullSafe(repeated_ids["id"]), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def _compute_sketches(
    texts: pa.Array, shingle_words: int, forest: Forest
) -> pa.StructArray:
    sets = shingle_sets(texts, shingle_words)
    signatures = forest.signatures(sets).ravel()
    return make_struct_array(
        n_shingles=sets.lengths,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(row) for row in sets], pa.binary()
        ),
        signature=Ragged.of_lengths(
            signatures, np.full(len(sets), forest.hashes)
        ).to_binary(),
    )


def _to_matrix(column: pa.Array, dtype: type = np.uint16) -> np.ndarray:
    return Ragged.of_bytes(column).values.view(dtype).reshape(len(column), -1)


def _find_duplicate_components(
    docs: DataFrame, members: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    """Return (member, component) for members with at least one near duplicate."""
    members = members.drop("fingerprint")
    shared_buckets = materialize(
        buckets.filter_shared_buckets(_descend(members, forest).drop("before"))
    )
    texts = docs.withColumnRenamed("id", "member")
    texts = materialize(
        texts.join(shared_buckets.select("member").distinct(), "member").distinct()
    )

    def verify(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(candidates, texts, shingle_words, forest.threshold)

    def build_sketches(member_texts: DataFrame) -> DataFrame:
        parities = map_slices(
            "text",
            lambda chunk: _compute_parity_sketches(chunk, shingle_words),
            "binary",
        )
        return members.join(
            member_texts.select("member", parities.alias("parities")), "member"
        )

    clusters = find_components(verify(_find_anchor_candidates(shared_buckets))).toDF(
        "member", "family"
    )
    leaves = _split_to_leaves(
        shared_buckets.select("bucket", "member"), members, clusters, forest
    )
    spanning_pairs = materialize(
        _find_leaf_candidates(leaves, build_sketches(texts), forest, spanning=True)
    )
    edges = materialize(verify(spanning_pairs))
    components = find_components(edges.union(clusters))

    failed_pairs = spanning_pairs.where("stands_in").join(
        edges, ["member", "partner"], "left_anti"
    )
    recheck_buckets = materialize(failed_pairs.select("bucket").distinct())
    if row_count(recheck_buckets):
        nodes = leaves.select("bucket", "member").join(
            recheck_buckets, "bucket", "left_semi"
        )
        nodes = nodes.join(components.toDF("member", "family"), "member", "left")
        nodes = materialize(buckets.filter_candidate_buckets(nodes))
        recheck_texts = texts.join(nodes.select("member").distinct(), "member")
        remaining_pairs = _find_leaf_candidates(
            nodes, build_sketches(recheck_texts), forest
        )
        components = find_components(verify(remaining_pairs).union(components))
    release(shared_buckets, texts)
    return components


def _descend(members: DataFrame, forest: Forest) -> DataFrame:
    """Return (bucket, member, before) for the nodes one stride below each member's start nodes.

    Start nodes come from the `starts` column if present, and are the roots otherwise. `before` is
    the start node's `outsiders` count: the number of members outside its largest cluster.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "starts" in batch.schema.names:
                node_ids, outsiders = (
                    f.to_numpy() for f in batch["starts"].flatten().flatten()
                )
                starts = Ragged.of_lengths(
                    node_ids.view(np.uint64), batch["starts"].value_lengths()
                )
            else:
                starts = forest.roots(len(batch))
                outsiders = np.zeros(len(starts.values), np.int64)
            origins, nodes = forest.descend(_to_matrix(batch["signature"]), starts)
            ids = batch["member"].to_numpy()[starts.owners[origins]]
            columns = {
                "bucket": nodes.view(np.int64),
                "member": ids,
                "before": outsiders[origins],
            }
            yield pa.record_batch(columns)

    return members.mapInArrow(descend, "bucket long, member long, before long")


def _find_anchor_candidates(shared_buckets: DataFrame) -> DataFrame:
    """Pair each member with its most frequent anchor and with its lowest-id anchor."""
    votes = buckets.count_anchor_votes(shared_buckets).where(
        F.col("member") != F.col("anchor")
    )
    most_frequent = F.max(F.struct("votes", "anchor"))["anchor"]
    anchors = votes.groupBy("member").agg(
        F.array(most_frequent, F.min("anchor")).alias("anchors")
    )
    return anchors.select(
        F.col("member").alias("bucket"),
        F.lit(0).cast("long").alias("tile"),
        "member",
        F.explode(F.array_distinct("anchors")).alias("partner"),
    )


def _split_to_leaves(
    nodes: DataFrame, members: DataFrame, clusters: DataFrame, forest: Forest
) -> DataFrame:
    """Split nodes until each is small or so homogeneous that splitting would add comparisons."""
    max_size_ratio = forest.threshold ** (forest.stride / 2)
    nodes = nodes.withColumn("before", F.lit(None).cast("long"))
    has_shrunk = F.coalesce(
        F.col("outsiders") < F.col("before") * max_size_ratio, F.lit(True)
    )
    leaves, depth = [], forest.stride
    while True:
        nodes = materialize(
            buckets.filter_candidate_buckets(nodes.join(clusters, "member", "left"))
        )
        is_large = (F.col("outsiders") > forest.leaf_size) & F.lit(
            depth < forest.max_depth
        )
        leaves.append(nodes.where(~(is_large & has_shrunk)).drop("before"))
        nodes_to_split = nodes.where(is_large & has_shrunk)
        if nodes_to_split.isEmpty():
            return union_by_name(leaves)
        starts = F.collect_set(F.struct("bucket", "outsiders")).alias("starts")
        active_members = members.join(
            nodes_to_split.groupBy("member").agg(starts), "member"
        )
        nodes = _descend(active_members, forest)
        depth = depth + forest.stride


def _compute_parity_sketches(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Hash each text's shingles into `_PARITY_BITS` bins and return the parity of each bin's count.

    Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on
    the size of the symmetric difference of their sets.
    """
    sets = shingle_sets(texts, shingle_words)
    bits = sets.owners * _PARITY_BITS + (sets.values % _PARITY_BITS).view(np.int64)
    parities = np.zeros(len(sets) * _PARITY_BITS // 8, np.uint8)
    np.bitwise_xor.at(parities, bits // 8, (1 << bits % 8).astype(np.uint8))
    return Ragged.of_lengths(
        parities, np.full(len(sets), _PARITY_BITS // 8)
    ).to_binary()


def _find_leaf_candidates(
    leaves: DataFrame, sketches: DataFrame, forest: Forest, spanning: bool = False
) -> DataFrame:
    """Return pairs that pass the signature and parity filters, each from its first shared leaf.

    With `spanning`, each tile prunes pairs that its closer pairs would already connect, so it emits
    fewer pairs than it has members. `stands_in` is true for all pairs from a tile that pruned any.
    """
    numerator, denominator = Fraction(str(forest.threshold)).as_integer_ratio()

    def filter_pairs(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        signatures = _to_matrix(batch["signature"])
        parities = _to_matrix(batch["parities"], np.uint64)
        ids, sizes, leaf_ids = (
            batch[name].to_numpy() for name in ("member", "n_shingles", "bucket")
        )
        candidates = [np.empty((3, 0), np.int64)]
        for left, right in buckets.iter_tile_pairs(batch, offsets):
            is_similar = (signatures[left] == signatures[right]).sum(
                axis=1
            ) >= forest.min_agreement
            left, right = left[is_similar], right[is_similar]
            distances = np.bitwise_count(parities[left] ^ parities[right]).sum(
                1, dtype=np.int64
            )
            size_sums = (sizes[left] + sizes[right]).astype(object)
            within_bound = distances <= size_sums * (denominator - numerator) // (
                denominator + numerator
            )
            candidates.append(np.stack([left, right, distances])[:, within_bound])
        left, right, distances = np.concatenate(candidates, axis=1)
        # Break ties by id so the output is deterministic across task retries.
        min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
        tile = np.searchsorted(offsets, left, "right")
        order = np.lexsort([max_ids, min_ids, distances, tile])

        get_leaves = cache(
            lambda row: set(batch["leaves"][row].values.to_numpy().tolist())
        )
        clusters, selected, pruned_flags = buckets.encode_cluster_labels(batch), [], []
        for pairs in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            indexed_pairs = zip(
                pairs.tolist(), left[pairs].tolist(), right[pairs].tolist()
            )
            retained = deduped = [
                i
                for i, a, b in indexed_pairs
                if min(get_leaves(a) & get_leaves(b)) == leaf_ids[a]
            ]
            if spanning:
                retained = list(
                    compress(
                        deduped,
                        spanning_edge_flags(
                            clusters[left[deduped]], clusters[right[deduped]]
                        ),
                    )
                )
            selected += retained
            pruned_flags += [len(retained) < len(deduped)] * len(retained)
        if selected:
            tile_keys = {
                name: batch[name].take(left[selected]) for name in buckets.TILE_KEY
            }
            columns = {
                "member": max_ids[selected],
                "partner": min_ids[selected],
                "stands_in": pruned_flags,
            }
            yield pa.record_batch(tile_keys | columns)

    leaves_by_member = leaves.groupBy("member").agg(
        F.collect_list("bucket").alias("leaves")
    )
    enriched_leaves = leaves.join(sketches.join(leaves_by_member, "member"), "member")
    tiled = buckets.assign_tiles(enriched_leaves, forest.leaf_size)
    schema = "bucket long, tile long, member long, partner long, stands_in boolean"
    pairs = buckets.map_tiles(tiled, filter_pairs, schema)
    blocks = (
        F.pmod(F.hash(id_col), F.lit(_TEXT_BLOCKS)) for id_col in ("member", "partner")
    )
    return pairs.withColumn("tile", F.xxhash64("tile", *blocks))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the (member, partner) pairs whose full shingle sets meet the Jaccard threshold.

    Each text is shuffled once per tile in which it is a candidate, rather than once per pair.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        )

    def verify_batch(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids = batch["member"].to_pylist()
        partners = batch["partners"].to_pylist()
        sets = [
            row
            for chunk in slices(batch["text"])
            for row in shingle_sets(chunk, shingle_words)
        ]
        edges = []
        for start, end in pairwise(offsets.tolist()):
            sets_by_id = {}
            for row in range(start, end):
                sets_by_id.setdefault(ids[row], []).append(sets[row])
            edges += [
                (ids[row], partner)
                for row in range(start, end)
                for partner in partners[row]
                if any(
                    meets_threshold(sets[row], other) for other in sets_by_id[partner]
                )
            ]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"member": endpoints[:, 0], "partner": endpoints[:, 1]})

    partner_row = F.struct(
        F.col("partner").alias("member"), F.lit(None).cast("long").alias("partner")
    )
    endpoint_rows = F.inline(F.array(F.struct("member", "partner"), partner_row))
    tile_members = (
        candidates.select(*buckets.TILE_KEY, endpoint_rows)
        .groupBy(*buckets.TILE_KEY, "member")
        .agg(F.collect_list("partner").alias("partners"))
    )
    return buckets.map_tiles(
        tile_members.join(texts, "member"), verify_batch, "member long, partner long"
    )
