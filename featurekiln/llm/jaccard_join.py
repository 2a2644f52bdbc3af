"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

See ``set_partitions`` for the candidate filter. The distributed join has four steps, none of which enumerates all
pairs in a group:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Match segments across all documents. A document with enough unique segments cannot have a near duplicate, which
   prunes most documents.
3. Partition the remaining candidates into blocks of bounded size, co-locating likely matches, and self-join each block.
4. Use an inverted index of signatures shared between blocks to route a document's parity sketch to every other block
   that may contain a match it is not yet connected to. Texts are shuffled only when the sketches cannot rule out a
   match. The result is therefore exact regardless of how the candidates were partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from featurekiln.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    find_sorted,
    per_text,
    share,
    iter_slices,
    to_struct_array,
)
from featurekiln.llm.components import connected_components
from featurekiln.llm.corpus import sanitize_text, stage, with_struct_fields
from featurekiln.llm.set_partitions import (
    Segments,
    ShingleSets,
    Similarity,
    merge_similar_groups,
    count_similar,
    candidate_mask,
)
from featurekiln.operators.joins import join_table

EDGE_SCHEMA = "a bigint, b bigint"
SKETCH_SCHEMA = (
    "id bigint, component bigint, home bigint, band bigint, size bigint, sketch binary"
)
NO_ANCHOR = np.iinfo(np.int64).max
MAX_BROADCAST_KEYS = 1_000_000
BLOCK_WEIGHT = 500_000
# Fixed per-document overhead in a block, measured in shingles.
DOCUMENT_WEIGHT = 50
# When an anchor group spans several blocks, about this many of its documents are replicated to all of them so that
# its components connect across blocks.
SCOUTS = 16
# A signature is a hot key if at least COMMON_HOLDERS documents have it in a 1-in-PROBE_EVERY sample.
# Neither setting affects the result.
COMMON_HOLDERS, PROBE_EVERY = 4, 256


def _fingerprint_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of(batch, similarity.shingle_words)
        digests = map(
            xxhash.xxh3_128_digest,
            np.split(sets.hashes, sizes_to_offsets(sets.sizes)[1:-1]),
        )
        return to_struct_array(
            {"n_shingles": sets.sizes, "fingerprint": pa.array(digests, pa.binary())}
        )

    return with_struct_fields(
        texts,
        per_text(fingerprint_batch, "text", "n_shingles bigint, fingerprint binary"),
    ).drop("text")


def _segments_by_slice(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            yield batch[rows], Segments(batch["text"][rows], similarity)


def _find_hot_signatures(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Return the sorted hot-key signatures found in a sample. Any that the sample misses are matched normally."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segments in _segments_by_slice(batches, similarity):
            yield pa.record_batch({"signature": segments.whole})

    sample = texts.filter(pmod(xxhash64("id"), PROBE_EVERY) == 0).select("text")
    counts = (
        sample.mapInArrow(emit_signatures, "signature bigint")
        .groupBy("signature")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= COMMON_HOLDERS)
        .orderBy(desc("count"))
        .limit(MAX_BROADCAST_KEYS)
    )
    return np.sort(hot_keys.toArrow()["signature"].to_numpy())


def _build_postings(
    ids: np.ndarray, segments: Segments, hot_signatures: np.ndarray
) -> pa.Table:
    """Build one posting per distinct signature in a slice of documents, plus one summary row per entry.

    Segments that are empty, in ``hot_signatures`` or repeated within the slice are known to be shared, so they are
    subtracted from the entry's spare segment count up front. Empty and hot segments emit no posting, and repeated
    segments emit a single posting with a null id.
    """
    entry_ids = ids[segments.set_of_entry]
    signatures, first_idx, inverse, counts = np.unique_all(segments.whole)
    is_empty = (
        np.bincount(segments.segment_of_shingle, minlength=len(segments.whole)) == 0
    )
    is_hot = find_sorted(hot_signatures, signatures) < len(hot_signatures)
    is_repeated = (is_hot | (counts > 1))[inverse]
    entries = segments.entry_of_segment[first_idx]
    doc_ids = pa.array(entry_ids[entries], mask=counts > 1)
    postings = pa.table(
        {"signature": signatures, "id": doc_ids, "band": segments.band[entries]}
    )
    anchors = np.where(is_repeated & ~is_empty, segments.whole, NO_ANCHOR)
    summaries = {
        "signature": entry_ids,
        "id": entry_ids,
        "band": segments.band,
        "n_spare": np.add.reduceat(~(is_empty | is_repeated), segments.first_segment)
        - segments.n_units,
        "anchor": np.minimum.reduceat(anchors, segments.first_segment),
    }
    unresolved_postings = postings.filter(~(is_empty[first_idx] | is_hot))
    return pa.concat_tables(
        [pa.table(summaries), unresolved_postings], promote_options="default"
    )


def _find_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the documents with too few unique segments to rule out a near duplicate.

    ``anchor`` is the blocking key: a document's smallest shared signature, which its near duplicates are likely to
    have too. Hot signatures are resolved before the shuffle, which keeps the per-signature groups small.
    """
    hot_signatures = share(texts.sparkSession, _find_hot_signatures(texts, similarity))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, segments in _segments_by_slice(batches, similarity):
            yield from _build_postings(
                batch["id"].to_numpy(), segments, hot_signatures.value
            ).to_batches()

    rows = texts.mapInArrow(
        emit_postings,
        "signature bigint, id bigint, band bigint, n_spare bigint, anchor bigint",
    )
    is_posting = col("n_spare").isNull()
    return (
        rows.withColumn("n_holders", F.count("*").over(Window.partitionBy("signature")))
        .filter(~is_posting | (col("n_holders") > 1) & col("id").isNotNull())
        .groupBy("id", "band")
        .agg(
            (count_if(is_posting) > F.min("n_spare")).alias("is_suspect"),
            F.min(coalesce("anchor", "signature")).alias("anchor"),
        )
        .filter("is_suspect")
        .groupBy("id")
        .agg(F.min("anchor").alias("anchor"))
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)


def _pack_into_blocks(
    candidates: DataFrame, texts: DataFrame, block_weight: int, scouts: bool = True
) -> DataFrame:
    """Assign each candidate a ``block`` and join its text. Oversized anchor groups are salted across blocks."""
    n_candidates, total_weight = candidates.agg(F.count("*"), F.sum("weight")).first()
    n_blocks = (total_weight or 0) // block_weight + 1
    skewed_anchors = (
        candidates.groupBy("anchor")
        .agg(
            ceil(F.sum("weight") / block_weight).alias("n_salts"),
            ceil(F.count("*") / SCOUTS).alias("per_scout"),
        )
        .filter("n_salts > 1")
    )
    should_replicate = (col("per_scout") >= col("n_salts")) & (
        pmod(F.hash("id"), "per_scout") == 0
    )
    row_salt = pmod(xxhash64("id"), coalesce("n_salts", lit(1)))
    salts = when(
        should_replicate & lit(scouts), _index_range(col("n_salts"))
    ).otherwise(array(row_salt))
    # Each skewed anchor's total weight exceeds block_weight, so there are fewer skewed anchors than blocks.
    if n_blocks <= MAX_BROADCAST_KEYS:
        with_salt_counts = candidates.join(broadcast(skewed_anchors), "anchor", "left")
    else:
        with_salt_counts = join_table(candidates, stage(skewed_anchors), "anchor")
    salted = with_salt_counts.select("id", "anchor", explode(salts).alias("salt"))
    assignments = salted.select(
        "id",
        ((pmod(xxhash64("anchor"), n_blocks) + col("salt")) % n_blocks).alias("block"),
    )
    can_broadcast = n_candidates <= MAX_BROADCAST_KEYS
    return texts.join(
        broadcast(assignments) if can_broadcast else assignments, "id"
    ).distinct()


def _link_within_blocks(
    block_docs: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Join probe texts to indexed texts in each block, returning only the edges needed to span merged components."""

    def find_spanning_edges(block: pa.Table) -> pa.Table:
        ids, old_labels, is_indexed, is_probing = (
            block[name].to_numpy()
            for name in ("id", "component", "is_indexed", "is_probing")
        )
        new_labels = merge_similar_groups(
            block["text"].combine_chunks(),
            old_labels,
            is_indexed,
            is_probing,
            similarity,
        )
        labels, first_idx = np.unique(old_labels, return_index=True)
        merged_idx = first_idx[new_labels[first_idx] != labels]
        return pa.table(
            {
                "a": ids[merged_idx],
                "b": ids[first_idx[np.searchsorted(labels, new_labels[merged_idx])]],
            }
        )

    return block_docs.groupBy(*keys).applyInArrow(find_spanning_edges, EDGE_SCHEMA)


def _count_within_blocks(
    block_docs: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Join probe texts to indexed texts in each block, returning only the match count per text."""

    def count_matches(block: pa.Table) -> pa.Table:
        ids, *columns = (
            block[name].to_numpy()
            for name in ("id", "copies", "is_indexed", "is_probing")
        )
        counts = count_similar(
            block["text"].combine_chunks(), ids, *columns, similarity
        )
        return pa.table({"id": ids, "n_links": counts}).filter(counts > 0)

    return block_docs.groupBy(*keys).applyInArrow(
        count_matches, "id bigint, n_links bigint"
    )


def _index_across_blocks(residents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the per-block and total posting list lengths of each signature that can match across blocks."""

    def index_block(block: pa.Table) -> pa.Table:
        segments = Segments(block["text"].combine_chunks(), similarity)
        signatures, inverse = np.unique(
            np.concatenate([segments.whole, segments.deletions()]), return_inverse=True
        )
        doc_idx = segments.set_of_entry[
            np.concatenate([segments.entry_of_segment, segments.entry_of_shingle()])
        ]
        min_labels = np.full(len(signatures), np.iinfo(np.int64).max)
        np.minimum.at(min_labels, inverse, block["component"].to_numpy()[doc_idx])
        n_whole, n_deletions = (
            np.bincount(part, minlength=len(min_labels))
            for part in np.split(inverse, [len(segments.whole)])
        )
        index = pa.table(
            {
                "signature": signatures,
                "n_whole": n_whole,
                "n_cut": n_deletions,
                "lowest": min_labels,
            }
        )
        return index.append_column("block", pa.repeat(block["block"][0], len(index)))

    schema = (
        "signature bigint, n_whole bigint, n_cut bigint, lowest bigint, block bigint"
    )
    posting_stats = stage(residents.groupBy("block").applyInArrow(index_block, schema))
    shared_signatures = (
        posting_stats.groupBy("signature")
        .count()
        .filter("count > 1")
        .select("signature")
    )
    shared_stats = stage(
        posting_stats.join(stage(shared_signatures), "signature", "semi")
    )
    totals = shared_stats.groupBy("signature").agg(
        F.sum("n_whole").alias("all_whole"),
        F.sum("n_cut").alias("all_cut"),
        F.min("lowest").alias("lowest_of_all"),
    )
    return shared_stats.join(stage(totals.filter("all_whole > 0")), "signature")


def _find_probe_blocks(
    residents: DataFrame, index: DataFrame, similarity: Similarity
) -> DataFrame:
    """For each document, find the other blocks where its probes match a component with a lower label than its own.

    A label is the minimum hash in its component, so large components tend to have low labels. Their documents stay
    in place, and documents from smaller components are shuffled to them.
    """

    def select_probes(block: pa.Table, posting_stats: pa.Table) -> pa.Table:
        segments = Segments(block["text"].combine_chunks(), similarity)
        signatures = np.concatenate([segments.whole, segments.deletions()])
        entries = np.concatenate(
            [segments.entry_of_segment, segments.entry_of_shingle()]
        )
        posting_stats = posting_stats.sort_by("signature")
        positions = find_sorted(posting_stats["signature"].to_numpy(), signatures)

        def get_stat(name: str) -> np.ndarray:
            return np.append(posting_stats[name].to_numpy(), 0)[positions]

        has_lower_label = (
            get_stat("lowest_of_all")
            < block["component"].to_numpy()[segments.set_of_entry[entries]]
        )
        n_whole, n_deletions = (
            (get_stat(f"all_{kind}") - get_stat(f"n_{kind}")) * has_lower_label
            for kind in ("whole", "cut")
        )
        n_segments = len(segments.whole)
        units = segments.allocate(
            n_whole[:n_segments], n_deletions[:n_segments], n_whole[n_segments:]
        )
        matches_whole = np.concatenate(
            [units > 0, units[segments.segment_of_shingle] > 1]
        ) & (n_whole > 0)
        matches_deletion = np.pad(units > 1, (0, len(segments.shingles))) & (
            n_deletions > 0
        )
        is_probe = matches_whole | matches_deletion
        probes = block.select(["id", "component", "block"]).take(
            segments.set_of_entry[entries[is_probe]]
        )
        extra_columns = [
            signatures[is_probe],
            matches_deletion[is_probe],
            segments.size[entries[is_probe]] + DOCUMENT_WEIGHT,
        ]
        return pa.table(
            [*probes.columns, *extra_columns],
            ["id", "component", "home", "signature", "finds_cut", "weight"],
        )

    schema = "id bigint, component bigint, home bigint, signature bigint, finds_cut boolean, weight bigint"
    return (
        residents.groupBy("block")
        .cogroup(index.groupBy("block"))
        .applyInArrow(select_probes, schema)
        .join(index, "signature")
        .filter("block != home AND lowest < component AND (n_whole > 0 OR finds_cut)")
        .select("id", "home", "block", "weight")
        .distinct()
    )


def _build_sketches(residents: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's set size and parity sketch per band. Sketches are much smaller than the text."""

    def emit_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, segments in _segments_by_slice(batches, similarity):
            entry_docs = batch.select(["id", "component", "block"]).take(
                segments.set_of_entry
            )
            parities = segments.parities()
            packed = unflatten_bytes(
                parities, sizes_to_offsets(segments.n_segments) * parities.itemsize
            ).cast(pa.binary())
            names = ["id", "component", "home", "band", "size", "sketch"]
            yield pa.record_batch(
                [*entry_docs.columns, segments.band, segments.size, packed], names
            )

    return residents.mapInArrow(emit_sketches, SKETCH_SCHEMA)


def _meetings(
    residents: DataFrame, visits: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return the texts to compare across blocks, keyed by target ``block`` and salted by ``turn`` to bound group size.

    Sketches are compared first. A probe or indexed document's text is not shuffled if its sketch rules out a match
    with every document on the other side of the join.
    """

    def filter_by_sketch(group: pa.Table) -> pa.Table:
        columns = (
            group[name].to_numpy()
            for name in ("band", "size", "component", "is_indexed")
        )
        is_candidate = candidate_mask(
            group["sketch"].combine_chunks(), *columns, similarity
        )
        return (
            group.filter(is_candidate)
            .group_by(["id", "home", "block", "turn", "is_indexed"], False)
            .aggregate([])
        )

    sketches = stage(_build_sketches(residents, similarity))
    salt_counts = visits.groupBy("block").agg(
        ceil(F.sum("weight") / block_weight).alias("n_turns")
    )
    indexed_sketches = (
        sketches.withColumn("block", col("home"))
        .join(salt_counts, "block")
        .withColumn("turn", explode(_index_range(col("n_turns"))))
    )
    probe_sketches = (
        visits.join(salt_counts, "block")
        .join(sketches, ["id", "home"])
        .withColumn("turn", pmod(xxhash64("id"), "n_turns"))
        .select(indexed_sketches.columns)
    )
    combined = indexed_sketches.union(probe_sketches).withColumn(
        "is_indexed", col("home") == col("block")
    )
    schema = "id bigint, home bigint, block bigint, turn bigint, is_indexed boolean"
    candidates = stage(
        combined.groupBy("block", "turn").applyInArrow(filter_by_sketch, schema)
    )
    with_texts = candidates.join(
        residents.withColumnRenamed("block", "home"), ["id", "home"]
    )
    return with_texts.withColumn("is_probing", ~col("is_indexed"))


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's integer key, ``n_shingles`` and ``component_id`` (the smallest key in its connected component).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size forms a single
    shingle. Null or blank texts have no shingles and match nothing. Rows with the same key belong to one component,
    which includes the matches of all their texts. Rows with a null key are excluded from matching and get a null
    component. Empty input returns no rows.

    ``block_weight`` is the approximate number of shingles a task indexes at a time. It does not affect the result.
    """
    texts = docs.select(
        col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    fingerprints = stage(_fingerprint_texts(texts, similarity))
    texts = texts.dropna()
    matchable = fingerprints.dropna().filter("n_shingles > 0")
    representatives = matchable.groupBy("fingerprint", "n_shingles").agg(
        F.min("id").alias("id")
    )
    exact_edges = matchable.withColumnRenamed("id", "a").join(
        representatives.withColumnRenamed("id", "b"), "fingerprint"
    )

    weights = representatives.select(
        "id", (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    blocks = stage(
        _pack_into_blocks(
            stage(_find_candidates(texts, similarity).join(weights, "id")),
            texts,
            block_weight,
        )
    )
    self_join_input = blocks.withColumns(
        {"component": col("id"), "is_indexed": lit(True), "is_probing": lit(True)}
    )
    local_edges = stage(_link_within_blocks(self_join_input, ["block"], similarity))

    local_components = connected_components(local_edges, xxhash64).withColumnRenamed(
        "node", "id"
    )
    block_docs = blocks.join(local_components, "id", "left").withColumn(
        "component", coalesce("component", xxhash64("id"))
    )
    block_docs = stage(block_docs)
    probes = stage(
        _find_probe_blocks(
            block_docs, stage(_index_across_blocks(block_docs, similarity)), similarity
        )
    )
    cross_block_edges = _link_within_blocks(
        _meetings(block_docs, probes, similarity, block_weight),
        ["block", "turn"],
        similarity,
    )

    edges = stage(
        exact_edges.filter("a != b")
        .select("a", "b")
        .union(local_edges)
        .union(cross_block_edges)
    )
    return fingerprints.join(
        connected_components(edges).withColumnRenamed("node", "id"), "id", "left"
    ).select(
        col("id").alias(key),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
    )


def count_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's key and ``n_links``, the exact number of other rows that are near duplicates of it.

    Rows are compared by text only, so null and duplicate keys get no special handling. Null or blank texts have no
    matches. Identical shingle sets are counted without being compared, and matching pairs are never shuffled. However,
    every match between distinct sets is verified. ``group_near_duplicates`` avoids that cost, so prefer it when only
    the groups are needed.
    """
    rows = docs.select(
        col(key).alias("key"), sanitize_text(text).alias("text")
    ).withColumn("content", col("text"))
    fingerprints = stage(_fingerprint_texts(rows, similarity))
    distinct_sets = stage(
        fingerprints.filter("n_shingles > 0")
        .groupBy("fingerprint", (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"))
        .agg(first("content").alias("text"), F.count("*").alias("copies"))
        .withColumn("id", monotonically_increasing_id())
    )
    texts = distinct_sets.select("id", "text", "copies", col("id").alias("component"))
    candidates = stage(
        _find_candidates(texts, similarity).join(
            distinct_sets.select("id", "weight"), "id"
        )
    )
    blocks = stage(_pack_into_blocks(candidates, texts, block_weight, scouts=False))
    self_join_input = blocks.withColumns(
        {"is_indexed": lit(True), "is_probing": lit(True)}
    )
    probes = stage(
        _find_probe_blocks(
            blocks, stage(_index_across_blocks(blocks, similarity)), similarity
        )
    )
    totals = (
        distinct_sets.selectExpr("id", "copies - 1 AS n_links")
        .union(_count_within_blocks(self_join_input, ["block"], similarity))
        .union(
            _count_within_blocks(
                _meetings(blocks, probes, similarity, block_weight),
                ["block", "turn"],
                similarity,
            )
        )
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    with_counts = fingerprints.join(
        distinct_sets.select("fingerprint", "id").join(totals, "id"),
        "fingerprint",
        "left",
    )
    return with_counts.select(
        col("key").alias(key), coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest key in each component and breaking ties by text.

    Rows with blank text or a null key match nothing, so they are kept. The keys to drop are broadcast when there are
    few enough of them, to avoid shuffling the texts.
    """
    groups = group_near_duplicates(docs, similarity, key, text).dropna()
    key_counts = groups.groupBy(col(key).alias("id"), "component_id").count()
    duplicate_keys = stage(
        key_counts.filter("id != component_id OR count > 1").select(
            "id", "component_id"
        )
    )
    if duplicate_keys.count() <= MAX_BROADCAST_KEYS:
        duplicate_keys = broadcast(duplicate_keys)
    rows = docs.select(
        col(key).cast("bigint").alias("id"),
        sanitize_text(text).alias("text"),
        struct("*").alias("row"),
    )
    deduped = rows.join(duplicate_keys, "id", "anti").select("row")
    tied_keys = duplicate_keys.filter("id = component_id")
    if not tied_keys.isEmpty():
        sort_key = struct("text", col("row").cast("string"))
        deduped = deduped.union(
            rows.join(tied_keys, "id", "semi")
            .groupBy("id")
            .agg(min_by("row", sort_key))
            .drop("id")
        )
    return deduped.select("row.*")
