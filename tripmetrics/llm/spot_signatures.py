"""Near-duplicate detection with spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

A signature is a common anchor word plus the chain of content words that follows it. Anchors are frequent in prose
and rare in menus and advertisements, so signatures capture a page's content rather than its boilerplate. Signature
sets are compared by Jaccard similarity. Sets of very different sizes cannot be similar, so they are partitioned
by size, and only those in the same or adjacent partitions are compared.

A text with too few anchors falls back to shingles. Shingles are not comparable with spot signatures, so if either
text in a pair has too few anchors, both are compared by their shingles.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.components import connected_components, with_component
from tripmetrics.llm.frames import bind_once, materialise_to_parquet
from tripmetrics.llm.text import STOP_WORDS, text_or_empty
from tripmetrics.llm.tiles import join_tiled
from tripmetrics.operators.joins import join_lookup, join_spread, bloom_filter_rows
from tripmetrics.session import checkpoint

# Stop words used as anchors: articles and forms of "to be".
ANCHORS = frozenset("""
    a an the are be been is was were
    das dem den der die ein eine einen ist sind war
    des du la le les un une est sont
    el las los una es son
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Spot signatures are used only if a text has at least _MIN_SPOTS of them, and one per _WORDS_PER_SPOT words.
_MIN_SPOTS = 3
_WORDS_PER_SPOT = 50

# Keeps rounding errors from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9

# The inverted index is keyed by signature and size partition.
_POSTING_KEY = ("signature", "partition")

# The 64-bit words of a set's bitmap.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")

# Signature schemes: spot signatures, fallback shingles for a text with too few anchors, and proxy shingles for
# comparing a text that has spot signatures with one that does not.
_SPOTS = "spots"
_SHINGLES = "shingles"
_STAND_IN = "stand-in"


def signatures(text: Column, chain: int = 2, spacing: int = 1) -> Column:
    """Return the sorted, distinct signature hashes of the full text. The result is deterministic and never empty.

    Uses ``spot_set``, falling back to ``shingle_set``. To compare two texts, use ``select_comparable_signatures``.
    """
    return F.coalesce(spot_set(text, chain, spacing), shingle_set(text, chain, spacing))


def spot_set(text: Column, chain: int = 2, spacing: int = 1) -> Column:
    """Return the sorted, distinct spot signatures of the full text, or null if it has too few anchors.

    A chain takes every ``spacing``-th content word after its anchor, up to ``chain`` words. Case and punctuation
    are ignored.
    """

    def extract_spots(filtered_words: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(
                filtered_words,
                lambda word, pos: F.when(word.isin(*sorted(ANCHORS)), pos),
            )
        )

        def hash_chains(content_words: Column) -> Column:
            return F.transform(
                anchor_positions,
                lambda pos, i: _hash_signature(
                    filtered_words[pos], content_words, pos - i, chain, spacing
                ),
            )

        return bind_once(
            F.filter(filtered_words, lambda word: ~word.isin(*sorted(ANCHORS))),
            hash_chains,
        )

    def build_signatures(words: Column) -> Column:
        def null_if_sparse(spots: Column) -> Column:
            return F.when(
                F.size(spots)
                >= F.greatest(F.size(words) / _WORDS_PER_SPOT, F.lit(_MIN_SPOTS)),
                spots,
            )

        return bind_once(
            bind_once(
                F.filter(words, lambda word: ~word.isin(*sorted(STOP_WORDS - ANCHORS))),
                extract_spots,
            ),
            null_if_sparse,
        )

    return F.sort_array(F.array_distinct(bind_once(_words(text), build_signatures)))


def shingle_set(text: Column, chain: int = 2, spacing: int = 1) -> Column:
    """Return the sorted, distinct shingle hashes of the full text, treating every word as an anchor.

    A text with no words gets its own hash as its only signature. Null is treated as an empty string.
    """

    def build_signatures(words: Column) -> Column:
        shingles = F.transform(
            words,
            lambda word, pos: _hash_signature(word, words, pos + 1, chain, spacing),
        )
        return F.when(F.size(words) > 0, shingles).otherwise(
            F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
        )

    return F.sort_array(F.array_distinct(bind_once(_words(text), build_signatures)))


def with_spot_signatures(text: Column, chain: int = 2, spacing: int = 1) -> Column:
    """Return a struct of ``text`` and its ``spots``, so signatures are computed once per text instead of per pair."""
    return F.struct(text.alias("text"), spot_set(text, chain, spacing).alias("spots"))


def select_comparable_signatures(
    left: Column, right: Column, chain: int = 2, spacing: int = 1
) -> list[Column]:
    """Return the spot signatures of two ``with_spot_signatures`` structs, or their shingles if either has too few."""
    both_have_spots = left["spots"].isNotNull() & right["spots"].isNotNull()
    return [
        F.when(both_have_spots, doc["spots"]).otherwise(
            shingle_set(doc["text"], chain, spacing)
        )
        for doc in (left, right)
    ]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of two signature sets of the same scheme."""
    return bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )


def is_match(left: Column, right: Column, threshold: float = 0.8) -> Column:
    """Check whether ``jaccard_similarity`` reaches ``threshold``, skipping the intersection if sizes rule it out."""
    sizes_compatible = (
        F.abs(
            _size_partition(F.size(left), threshold)
            - _size_partition(F.size(right), threshold)
        )
        <= 1
    )
    return F.when(
        sizes_compatible, jaccard_similarity(left, right) >= threshold
    ).otherwise(False)


def cluster_by_similarity(
    documents: DataFrame,
    threshold: float = 0.8,
    chain: int = 2,
    spacing: int = 1,
    tile_side: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_signatures`` and ``class_id``, the minimum id in its connected component.

    Finds every match without comparing all pairs in a group of near-duplicates. Each set is first compared with two
    leaders per posting list, then only with sets that are still in another cluster. ``tile_side`` limits how many
    of those are joined in one task and does not affect the result.

    Texts are not truncated. Identical sets, such as those of null and empty texts, are deduplicated up front.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = documents.select("doc_id", text_or_empty("text").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    shingles = shingle_set(F.col("text"), chain, spacing)
    doc_signatures = texts.withColumn(
        "spots", spot_set(F.col("text"), chain, spacing)
    ).select(
        "doc_id",
        "digest",
        F.when(F.col("spots").isNull(), _SHINGLES).otherwise(_SPOTS).alias("scheme"),
        F.coalesce("spots", shingles).alias("signatures"),
    )
    set_metadata = {
        "set": F.xxhash64("scheme", "signatures"),
        "size": F.size("signatures"),
    }
    doc_signatures = materialise_to_parquet(
        doc_signatures.withColumns(set_metadata), "signatures"
    )
    proxy_sets = _build_proxy_shingle_sets(
        texts, shingles, doc_signatures, threshold - _EPSILON
    )
    columns = ["set", "size", "scheme", "signatures"]
    sets = materialise_to_parquet(
        doc_signatures.select(columns).union(proxy_sets.select(columns)).distinct(),
        "signature-sets",
    )
    probes, index = _build_postings(sets, threshold - _EPSILON)
    leader_matches = _verify_candidates(
        _pair_with_leaders(probes, index, threshold - _EPSILON), sets, threshold
    )
    initial_clusters = connected_components(
        leader_matches.union(proxy_sets.select("set", "owner"))
    )
    candidates = _find_cross_cluster_candidates(
        probes, index, initial_clusters, threshold - _EPSILON, tile_side
    )
    clusters = connected_components(
        initial_clusters.union(_verify_candidates(candidates, sets, threshold))
    )

    doc_sets = doc_signatures.select("doc_id", "set", "size")
    members = checkpoint(
        with_component(doc_sets, "set", clusters, "class", spread_by="doc_id")
    )
    cluster_ids = checkpoint(
        members.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    )
    clustered_docs = join_lookup(members, cluster_ids, ["class"], spread_by="doc_id")
    return clustered_docs.select(
        "doc_id", F.col("size").alias("n_signatures"), "class_id"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _hash_signature(
    anchor: Column, words: Column, start: Column, chain: int, spacing: int
) -> Column:
    return F.xxhash64(
        anchor, *(F.get(words, start + (i + 1) * spacing - 1) for i in range(chain))
    )


def _build_proxy_shingle_sets(
    texts: DataFrame, shingles: Column, doc_signatures: DataFrame, threshold: float
) -> DataFrame:
    """Build shingle sets for texts with spot signatures that may match a shingle-only text.

    ``owner`` identifies the text's spot signature set. A match requires at least a ``threshold`` fraction of its
    shingles to occur in shingle-only texts. A Bloom filter prunes most texts map-side, so only the remaining texts'
    shingles are materialised and checked exactly.
    """

    def find_overlapping_digests(hits: DataFrame) -> DataFrame:
        counts = hits.groupBy("doc_id", "digest", "size").count()
        return (
            counts.filter(F.col("count") >= threshold * F.col("size"))
            .select("digest")
            .distinct()
        )

    fallback_docs = doc_signatures.filter(F.col("scheme") == _SHINGLES)
    fallback_shingles = checkpoint(
        fallback_docs.select(F.explode("signatures").alias("signature")).distinct()
    )
    shingles_with_size = bind_once(
        shingles,
        lambda hashes: F.transform(hashes, lambda x: F.struct(x, F.size(hashes))),
    )
    doc_shingles = texts.select(
        "doc_id", "digest", F.inline(shingles_with_size).alias("signature", "size")
    )
    spot_sets = (
        doc_signatures.filter(F.col("scheme") == _SPOTS)
        .select("digest", F.col("set").alias("owner"))
        .distinct()
    )
    owners = checkpoint(
        spot_sets.join(
            find_overlapping_digests(
                bloom_filter_rows(doc_shingles, fallback_shingles, "signature")
            ),
            "digest",
        )
    )
    candidates = materialise_to_parquet(
        join_lookup(texts, owners, ["digest"], "inner", spread_by="doc_id")
        .select(
            "doc_id",
            "digest",
            "owner",
            F.lit(_STAND_IN).alias("scheme"),
            shingles.alias("signatures"),
        )
        .withColumns(
            {"set": F.xxhash64("owner", "signatures"), "size": F.size("signatures")}
        ),
        "stand-ins",
    )
    exploded = candidates.select(
        "doc_id", "digest", "size", F.explode("signatures").alias("signature")
    )
    confirmed = checkpoint(
        find_overlapping_digests(
            join_lookup(
                exploded,
                fallback_shingles,
                ["signature"],
                "left_semi",
                spread_by="doc_id",
            )
        )
    )
    return join_lookup(
        candidates, confirmed, ["digest"], "left_semi", spread_by="doc_id"
    )


def _size_partition(size: Column, threshold: float) -> Column:
    """Return the partition for a set size. Partition boundaries grow by a factor of ``1 / threshold``."""
    return F.floor(F.log(size) / -math.log(threshold - _EPSILON))


def _build_bitmap(hashes: Column) -> list[Column]:
    """Build an XOR bitmap. Its Hamming distance lower-bounds the sets' symmetric difference (Sandes et al., 2020)."""

    def build_word(word_index: int) -> Column:
        def flip_bit(bits: Column, signature: Column) -> Column:
            in_word = (
                F.shiftright(signature, 6).bitwiseAND(len(_BITMAP_COLUMNS) - 1)
                == word_index
            ).cast("long")
            return bits.bitwiseXOR(
                F.call_function(
                    "shiftleft", in_word, signature.bitwiseAND(63).cast("int")
                )
            )

        return F.aggregate(hashes, F.lit(0).cast("long"), flip_bit)

    return [
        build_word(word_index).alias(name)
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    ]


def _build_postings(sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Build the probe and index postings for prefix filtering. Larger sets probe the index for smaller ones.

    Signatures are ranked by ascending frequency. Matching sets must share a signature in their prefixes (Xiao et
    al., 2008), so boilerplate repeated across many documents generates no candidates.
    """
    exploded = sets.select("set", "size", F.explode("signatures").alias("signature"))
    shared_counts = checkpoint(
        exploded.groupBy("signature").count().filter("count > 1")
    )
    shared = join_lookup(
        bloom_filter_rows(exploded, shared_counts, "signature"),
        shared_counts,
        ["signature"],
        "inner",
        spread_by="set",
    )
    size, rank = F.col("size"), F.col("rank")
    reverse_rank = F.row_number().over(
        Window.partitionBy("set").orderBy(F.desc("count"), "signature")
    )
    ranked = (
        shared.withColumn("rank", size - reverse_rank)
        .filter(rank <= (1 - threshold) * size)
        .drop("count")
    )
    ranked = checkpoint(
        ranked.join(sets.select("set", *_build_bitmap(F.col("signatures"))), "set")
    )
    partition = _size_partition(size, threshold)
    probes = ranked.withColumn(
        "partition", F.explode(F.array(partition, partition - 1))
    )
    return probes, ranked.filter(
        rank <= (1 - threshold) / (1 + threshold) * size
    ).withColumn("partition", partition)


def _pair_with_leaders(
    probes: DataFrame, index: DataFrame, threshold: float
) -> DataFrame:
    """Pair each set with the leaders of the posting lists it probes, pruning pairs with the bitmap filter.

    The first leader is the set with the fewest rarer signatures, likely the original among edited copies. It may be
    an outlier, so a second is chosen by hash. That one almost certainly belongs to any group dominating the list.
    """
    set_metadata = F.struct("set", "size", *_BITMAP_COLUMNS)
    leader_pair = F.array(
        F.min_by(set_metadata, F.struct("rank", "size", "set")), F.min(set_metadata)
    )
    leaders = index.groupBy(*_POSTING_KEY).agg(
        F.array_distinct(leader_pair).alias("leaders")
    )
    probes_with_leaders = join_spread(
        probes, leaders, _POSTING_KEY, "inner", spread_by="set"
    )
    pairs = probes_with_leaders.select(
        set_metadata.alias("one"), F.explode("leaders").alias("other")
    )
    return pairs.filter(
        _passes_overlap_bounds(F.col("one"), F.col("other"), threshold)
    ).select("one.set", "other.set")


def _find_cross_cluster_candidates(
    probes: DataFrame,
    index: DataFrame,
    clusters: DataFrame,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    """Return candidate pairs of sets that share a posting key but are still in different ``clusters``.

    Members of a posting list's largest cluster are never paired with each other, so at most half of the joined
    pairs fall within one cluster.
    """
    probes, index = (
        with_component(df, "set", clusters, "class", spread_by="signature")
        for df in (probes, index)
    )
    counts = index.groupBy(*_POSTING_KEY, "class").count()
    largest_clusters = checkpoint(
        counts.groupBy(*_POSTING_KEY).agg(
            F.max_by("class", F.struct("count", "class")).alias("largest")
        )
    )

    def prepare_join_side(
        postings: DataFrame, alias: str, in_largest: Column
    ) -> DataFrame:
        flagged = join_lookup(
            postings, largest_clusters, _POSTING_KEY, "inner", spread_by="set"
        ).withColumn("in_largest", in_largest)
        set_metadata = F.struct("set", "size", "rank", "class", *_BITMAP_COLUMNS).alias(
            alias
        )
        return materialise_to_parquet(
            flagged.select(*_POSTING_KEY, "in_largest", set_metadata), "postings"
        )

    is_in_largest = F.col("class") == F.col("largest")
    probe_flags = F.explode(
        F.when(is_in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    )
    pairs = join_tiled(
        prepare_join_side(probes, "one", probe_flags),
        prepare_join_side(index, "other", is_in_largest),
        [*_POSTING_KEY, "in_largest"],
        tile_side,
    )
    return pairs.filter(
        _passes_positional_filter(F.col("one"), F.col("other"), threshold)
    ).select("one.set", "other.set")


def _passes_overlap_bounds(
    left: Column, right: Column, threshold: float, *bounds: Column
) -> Column:
    """Check whether two sets can reach the required overlap, given their sizes, bitmaps and any extra ``bounds``."""
    total_size = left["size"] + right["size"]
    hamming_distance = sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in _BITMAP_COLUMNS
    )
    return (
        F.least(
            left["size"], right["size"], (total_size - hamming_distance) / 2, *bounds
        )
        >= threshold / (1 + threshold) * total_size
    )


def _passes_positional_filter(
    probe: Column, indexed: Column, threshold: float
) -> Column:
    """Check whether two sets are in different clusters and pass the positional and bitmap filters."""
    may_match = _passes_overlap_bounds(
        probe,
        indexed,
        threshold,
        *(posting["size"] - posting["rank"] for posting in (probe, indexed)),
    )
    # Sets of equal size are paired in both directions, so keep only one ordering.
    is_ordered = F.struct(probe["size"], probe["set"]) > F.struct(
        indexed["size"], indexed["set"]
    )
    return (probe["class"] != indexed["class"]) & may_match & is_ordered


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the matching ``candidates``, excluding self-pairs. Leaders are hot keys, so they are spread over tasks."""
    pairs = checkpoint(
        candidates.toDF("one", "other").filter("one != other").distinct()
    )
    set_ids = checkpoint(
        pairs.select(F.explode(F.array("one", "other")).alias("set")).distinct()
    )
    candidate_sets = bloom_filter_rows(
        sets.select("set", "scheme", "signatures"), set_ids, "set"
    )
    with_first = join_spread(
        pairs,
        candidate_sets.toDF("one", "first_scheme", "first"),
        ["one"],
        "inner",
        spread_by="other",
    )
    joined = join_spread(
        with_first,
        candidate_sets.toDF("other", "second_scheme", "second"),
        ["other"],
        "inner",
        spread_by="one",
    )
    first_scheme = F.col("first_scheme")
    second_scheme = F.col("second_scheme")
    is_comparable = ((first_scheme == _SPOTS) == (second_scheme == _SPOTS)) & (
        (first_scheme != _STAND_IN) | (second_scheme != _STAND_IN)
    )
    return joined.filter(
        is_comparable & is_match(F.col("first"), F.col("second"), threshold)
    ).select("one", "other")
