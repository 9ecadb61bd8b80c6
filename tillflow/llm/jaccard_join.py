"""Exact Jaccard similarity self-join on word shingles, using the grouped prefix join of Bouros, Ge and Mamoulis (2012).

1. Deduplicate identical shingle sets and prune sets that provably have no match (see `shingles`).
2. Sort the remaining shingles by ascending frequency. Similar sets must share at least one prefix shingle.
3. Group sets by size and prefix. Shingles unique to one set count toward the prefix length but their values are not in
   the group key, so copies that differ only in unique edits fall into the same group.
4. Join groups on prefix shingles and prune the candidate pairs with size, positional and bitmap filters.
5. Expand the remaining group pairs into member pairs and verify their exact overlap.

A cluster of near-duplicates has quadratically many edges, but few are needed to connect it. For connected components,
each group is therefore first compared with one leader per prefix shingle, and each member with its group's head.
Steps 4 and 5 then cover all pairs that are not yet connected.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillflow.functions.checks import is_not_true
from tillflow.llm.shingles import (
    count_matched_probes,
    filter_candidate_sets,
    materialize_shingle_sets,
    summarize_sets,
)
from tillflow.llm.tables import broadcast_if_small, exclude_documents
from tillflow.llm.tasks import small_batches, sanitize_text
from tillflow.operators.linking import find_component_roots
from tillflow.operators.relational import (
    repartition_for_fan_out,
    join_aggregate,
    get_top_n_per_group,
)
from tillflow.sources.scratch import materialize, working_tables

# Groups that share a prefix shingle are joined in tiles of about this size, so a skewed key can be spread across tasks.
TILE_SIZE = 1024

# The length of the bitmap filter of Sandes, Teodoro and Melo (2020), in 64-bit words.
BITMAP_WORDS = 8

_SET_KEY_COLUMNS = ["set_key", "set_check", "size"]


def find_near_duplicate_components(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest connected id) for each `(doc_id, text)` row.

    Each document is represented by its set of `width`-word shingles, with A-Z lowercased; a shorter document has a
    single shingle. Two documents match if their Jaccard similarity is at least `percent`. Candidates are never capped
    or sampled, and shingles are compared by 64-bit hash. Null or blank texts match nothing. Duplicate rows are
    preserved, and rows that share an id share a component. Rows with a null id match nothing and get a null component.
    Empty input gives an empty result, and other columns are ignored.
    """
    with working_tables(docs.sparkSession) as retain, small_batches(docs.sparkSession):
        documents, members = _prepare_shingle_sets(docs, percent, width)
        groups = materialize(_build_cells(members.withColumn("component", lit(0))))
        initial_roots = find_component_roots(
            _to_edges(
                _verified(
                    _generate_star_candidates(members, groups, percent),
                    members,
                    percent,
                )
            )
        )

        members = _with_component_id(members, "doc_id", initial_roots, "component")
        cross_component_pairs = _verified(
            _generate_cross_component_candidates(members, percent), members, percent
        )
        # An id that appears with several texts connects their shingle sets.
        min_set_ids = (
            documents.groupBy("doc_id").agg(F.min("first_id").alias("low")).dropna()
        )
        same_id_edges = join_aggregate(
            documents, min_set_ids, "doc_id", "inner"
        ).select(col("first_id").alias("high"), "low")
        extra_edges = materialize(
            _to_edges(cross_component_pairs).union(
                same_id_edges.where(col("high") != col("low"))
            )
        )
        roots = (
            initial_roots
            if extra_edges.isEmpty()
            else find_component_roots(initial_roots.union(extra_edges))
        )

        result = _with_component_id(documents, "first_id", roots, "component_id")
        return retain(
            result.select("doc_id", col("size").alias("n_shingles"), "component_id")
        )


def find_similar_pairs(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the mapping from documents to sets.

    Matching follows the rules of `find_near_duplicate_components`. Each set is identified by its lowest document id.
    The results are `(left_id, right_id, jaccard)`, with the lower id on the left, and `(doc_id, first_id)`. The number
    of pairs can be quadratic, so prefer connected components where possible.
    """
    with working_tables(docs.sparkSession) as retain, small_batches(docs.sparkSession):
        documents, members = _prepare_shingle_sets(docs, percent, width)
        matches = _verified(
            _generate_cross_component_candidates(
                members.withColumn("component", col("set_key")), percent
            ),
            members,
            percent,
        )
        pairs = matches.select(
            col("low").alias("left_id"), col("high").alias("right_id"), "jaccard"
        )
        return retain(pairs), retain(documents.select("doc_id", "first_id"))


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep one row with the lowest id per component, preserving all columns. Rows with a null id are kept."""
    components = find_near_duplicate_components(docs, percent, width)
    is_root = col("doc_id") == col("component_id")
    counts = components.where(is_root).groupBy("doc_id").count()
    duplicate_ids = broadcast_if_small(counts.where(col("count") > 1).select("doc_id"))
    unique_docs = exclude_documents(
        docs, components.where(~is_root).select("doc_id").union(duplicate_ids)
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    return unique_docs.unionByName(
        get_top_n_per_group(
            duplicate_rows, ["doc_id"], [xxhash64(to_json("row"))], 1
        ).select("row.*")
    )


def _prepare_shingle_sets(
    docs: DataFrame, percent: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their set's `size` and lowest id (`first_id`), and the candidate sets for the join."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    summaries = materialize(summarize_sets(texts, width))
    valid_summaries = summaries.where(col("doc_id").isNotNull() & (col("size") > 0))
    sets = materialize(
        valid_summaries.groupBy(*_SET_KEY_COLUMNS).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    first_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id")).alias(
        "first_id"
    )
    documents = materialize(
        summaries.join(sets, _SET_KEY_COLUMNS, "left").select(
            "doc_id", "size", first_id
        )
    )

    probe_counts = count_matched_probes(
        texts, width, percent, summaries.agg(F.sum("size")).first()[0] or 0
    )
    candidate_ids = filter_candidate_sets(sets, probe_counts, percent).select(
        col("first_id").alias("doc_id")
    )
    candidate_sets = materialize(
        materialize_shingle_sets(
            texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"), width
        )
    )
    return documents, materialize(_members(candidate_sets, percent))


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets with a shared prefix shingle, with all their `shared` shingles (rarest first) and `group` key."""
    set_shingles = sets.select("set_key", explode("shingles").alias("shingle"))
    shingle_counts = set_shingles.groupBy("shingle").count().where(col("count") > 1)
    rarest_first = sort_array(collect_set(struct("count", "shingle")))["shingle"]
    shared = (
        join_aggregate(set_shingles, shingle_counts, "shingle", "inner")
        .groupBy("set_key")
        .agg(rarest_first.alias("shared"))
    )
    sizes = sets.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max(size("shingles")).alias("size")
    )

    # Shingles unique to a set are the rarest, so they occupy the first positions of its prefix.
    prefix_length = (size("shared") - ceil(col("size") * percent / 100) + 1).cast("int")
    return (
        shared.join(sizes.withColumn("size", col("size").cast("bigint")), "set_key")
        .where(prefix_length > 0)
        .withColumns(
            {
                "n_shared": size("shared").cast("bigint"),
                "prefix": F.slice("shared", 1, prefix_length),
            }
        )
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _build_cells(members: DataFrame) -> DataFrame:
    """Aggregate members into one cell per `(group, component)`, with the lowest set key as its `head`."""
    group_columns = (first(name).alias(name) for name in ("size", "n_shared", "prefix"))
    return members.groupBy("group", "component").agg(
        F.min("set_key").alias("head"), *group_columns
    )


def _build_prefix_postings(cells: DataFrame) -> DataFrame:
    """Build an inverted index with one posting per cell and prefix `shingle`.

    Each `entry` includes the previous shingle (`before`) and the number of shingles from this position on (`remain`).
    """
    exploded = cells.select("*", posexplode("prefix").alias("place", "shingle"))
    entry = struct(
        ((col("size") - col("n_shared")) / col("size")).alias("own_share"),
        "head",
        "group",
        "component",
        "size",
        "n_shared",
        (col("n_shared") - col("place")).alias("remain"),
        get("prefix", col("place") - 1).alias("before"),
    )
    return exploded.select("shingle", entry.alias("entry"))


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)


def _passes_positional_filter(percent: int) -> Column:
    """Check whether `entry` and `other` can match if this is their first shared shingle. Also acts as a size filter."""
    return _meets_jaccard_threshold(
        least("entry.remain", "other.remain"),
        col("entry.size") + col("other.size"),
        percent,
    )


def _generate_star_candidates(
    members: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Generate likely matches, at most one per posting and one per member.

    Each shingle's leader is the group with the lowest fraction of unique shingles.
    """
    postings = _build_prefix_postings(groups)
    leaders = postings.groupBy("shingle").agg(F.min("entry").alias("other"))
    leader_pairs = join_aggregate(postings, leaders, "shingle", "inner").where(
        _passes_positional_filter(percent)
    )
    head_pairs = members.select("group", "set_key").join(
        groups.select("group", "head"), "group"
    )
    return leader_pairs.select("entry.head", "other.head").union(
        head_pairs.select("set_key", "head")
    )


def _generate_cross_component_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Generate all pairs of members in different components that pass the filters."""
    members = members.withColumn("cell", struct("group", "component"))
    unresolved = materialize(
        _filter_unresolved_postings(
            _build_prefix_postings(materialize(_build_cells(members)))
        )
    )
    bitmaps = materialize(_build_bitmaps(members.join(unresolved, "cell", "left_semi")))
    unresolved = unresolved.join(bitmaps, "cell").withColumn(
        "entry", struct("entry.*", "cell", "in_all", "in_any")
    )

    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    replicated = unresolved.where(~col("in_block")).select(
        "shingle", col("entry").alias("other"), all_tiles
    )
    tiled = unresolved.select(
        "shingle", "entry", "in_block", pmod("entry.head", "n_tiles").alias("tile")
    )
    joined = repartition_for_fan_out(replicated, "shingle", "tile").join(
        repartition_for_fan_out(tiled, "shingle", "tile"), ["shingle", "tile"]
    )
    cell_pairs = joined.where(
        (col("in_block") | (col("entry.head") < col("other.head")))
        & (col("entry.component") != col("other.component"))
        & is_not_true(col("entry.before") == col("other.before"))
        & _passes_positional_filter(percent)
        & _passes_bitmap_filter(percent)
    )

    expanded = (
        cell_pairs.select("entry.cell", "other.cell").toDF("entry", "other").distinct()
    )
    for side in ("entry", "other"):
        expanded = expanded.join(
            members.select("cell", "set_key").toDF(side, f"{side}_key"), side
        )
    return expanded.select("entry_key", "other_key")


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of shingles that still have cell pairs to compare.

    Cells need no comparison if they are in the same component or were already paired on the same previous shingle.
    Each shingle's largest such block is flagged `in_block` and never self-joined, so its pairs are not even generated.
    """
    block_keys = array("entry.component", "entry.before")
    exploded = postings.select("shingle", posexplode(block_keys).alias("kind", "tie"))
    blocks = exploded.groupBy(*exploded.columns).count()
    largest_block = F.max(
        when(col("tie").isNotNull(), struct("count", "kind", "tie"))
    ).alias("block")
    shingle_stats = blocks.groupBy("shingle").agg(
        largest_block, (F.sum("count") / 2).alias("n_cells")
    )
    return join_aggregate(
        postings,
        shingle_stats.where(col("block.count") < col("n_cells")),
        "shingle",
        "inner",
    ).select(
        "shingle",
        "entry",
        struct("entry.group", "entry.component").alias("cell"),
        get(block_keys, "block.kind").eqNullSafe(col("block.tie")).alias("in_block"),
        ceil(col("n_cells") / TILE_SIZE).alias("n_tiles"),
    )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Return the AND (`in_all`) and OR (`in_any`) of each cell's member bitmaps. Each shared shingle flips one bit."""

    def flip_bit(words: Column, shingle: Column) -> Column:
        word_index = pmod(shiftright(shingle, 6), lit(BITMAP_WORDS))
        bit = shingle.bitwiseAND(63).cast("int")
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
        return transform(
            words,
            lambda word, i: when(i == word_index, word.bitwiseXOR(mask)).otherwise(
                word
            ),
        )

    bitmap = aggregate(
        "shared", lit([0] * BITMAP_WORDS).cast("array<bigint>"), flip_bit
    )
    words = members.select("cell", posexplode(bitmap).alias("number", "word"))
    word_columns = [when(col("number") == i, col("word")) for i in range(BITMAP_WORDS)]
    return words.groupBy("cell").agg(
        array(*map(bit_and, word_columns)).alias("in_all"),
        array(*map(bit_or, word_columns)).alias("in_any"),
    )


def _passes_bitmap_filter(percent: int) -> Column:
    """Check whether `entry` and `other` can match, given that each differing bit implies a shingle one side lacks."""
    n_differing_bits = sum(
        bit_count(
            col(f"{left}.in_all")[i].bitwiseAND(bitwise_not(col(f"{right}.in_any")[i]))
        )
        for left, right in permutations(["entry", "other"])
        for i in range(BITMAP_WORDS)
    )
    max_overlap = (col("entry.n_shared") + col("other.n_shared") - n_differing_bits) / 2
    return _meets_jaccard_threshold(
        max_overlap, col("entry.size") + col("other.size"), percent
    )


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Verify candidate pairs of set keys and return the matches as `(high, low, jaccard)`, using document ids."""
    pairs = pairs.toDF("one", "another").where(col("one") != col("another"))
    pairs = (
        pairs.select(least("one", "another"), greatest("one", "another"))
        .toDF("a_key", "b_key")
        .distinct()
    )
    sets = members.select("set_key", struct("doc_id", "size", "shared"))
    joined = pairs.join(sets.toDF("a_key", "a"), "a_key").join(
        sets.toDF("b_key", "b"), "b_key"
    )
    overlap = size(array_intersect("a.shared", "b.shared")).cast("bigint")
    total_size = col("a.size") + col("b.size")
    return joined.where(_meets_jaccard_threshold(overlap, total_size, percent)).select(
        greatest("a.doc_id", "b.doc_id").alias("high"),
        least("a.doc_id", "b.doc_id").alias("low"),
        (overlap / (total_size - overlap)).alias("jaccard"),
    )


def _to_edges(matches: DataFrame) -> DataFrame:
    return matches.select("high", "low").where(col("high") != col("low"))


def _with_component_id(
    rows: DataFrame, node_column: str, roots: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with the lowest id in the connected component of `node_column`."""
    return rows.join(roots.toDF(node_column, name), node_column, "left").withColumn(
        name, coalesce(name, node_column)
    )
