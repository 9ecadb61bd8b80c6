"""Bottom-k sketches of word shingles, based on Broder (1997) and Beyer et al. (2007), using only Spark built-ins.

A sketch is the sorted array of the `k` smallest distinct hashes of a text's shingles. The sketch of a union is the `k`
smallest hashes of the input sketches, so sketches merge exactly across the chunks of a long text or the texts in a
group. The merged sketch of two texts is also a uniform sample of their union, which underlies all estimates here. They
are exact if the union has fewer than `k` shingles, and otherwise have a standard error of about `1 / sqrt(k)` or less.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillflow.llm.spans import let
from tillflow.llm.words import WORD_PATTERN, ascii_lower
from tillflow.operators.relational import get_top_n_per_group

SKETCH_SIZE = 128

# Long texts are sketched in chunks of this many shingles, which bounds the size of each sort.
SHINGLES_PER_CHUNK = 2048

# Hashes have 60 bits, so that each is 15 hexadecimal digits.
_HASH_BITS = 60


def add_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Add the sketch of each full text as the column `name`.

    Null or blank text produces an empty sketch, and identical texts produce identical sketches. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through, but an
    existing `name` column is overwritten.
    """
    return docs.withColumn(name, sketch(col(text), k))


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Sketch a text's word shingles after ASCII lowercasing. Fewer than `shingle_size` words form a single shingle."""

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_size, lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle = (get(words, start + offset) for offset in range(shingle_size))
            return shiftrightunsigned(xxhash64(*shingle), 64 - _HASH_BITS)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + SHINGLES_PER_CHUNK - 1, last_start)
            )
            return merge(acc, transform(starts, hash_shingle), k)

        empty_sketch = array().cast("array<bigint>")
        merged = aggregate(
            sequence(lit(0), last_start, lit(SHINGLES_PER_CHUNK)),
            empty_sketch,
            merge_chunk,
        )
        return when(size(words) > 0, merged).otherwise(empty_sketch)

    return let(
        regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0), sketch_words
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, key_cols: Sequence[str], name: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, including null keys, without shuffling an entire group to a single task."""
    hashes = df.select(
        struct(*key_cols).alias("group"), explode_outer(name).alias("hash")
    ).distinct()
    bottom_k = get_top_n_per_group(hashes, ["group"], [asc_nulls_last("hash")], k)
    return (
        bottom_k.groupBy("group")
        .agg(sort_array(collect_list("hash")).alias(name))
        .select("group.*", name)
    )


def estimate_cardinality(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    return when(size(sketch_col) < k, size(sketch_col)).otherwise(
        (k - 1) * 2.0**_HASH_BITS / (get(sketch_col, k - 1) + 1)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity. Two empty sketches are equal, so their similarity is 1."""
    return let(
        merge(left, right, k),
        lambda sample: _overlap_ratio(
            sample, array_intersect(left, right), if_empty=lit(1.0)
        ),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`.

    The result is 1 if `query` is empty, and null if it is so much smaller that none of its hashes can be compared.
    """
    comparable = F.filter(
        query, lambda value: (size(reference) < k) | (value <= get(reference, k - 1))
    )
    return let(
        comparable,
        lambda sample: _overlap_ratio(
            sample, reference, if_empty=when(size(query) == 0, 1.0)
        ),
    )


def sketch_to_hex(sketch_col: Column) -> Column:
    """Serialize a sketch as a string of concatenated fixed-width hexadecimal hashes."""
    return array_join(
        transform(sketch_col, lambda value: lpad(F.hex(value), _HASH_BITS // 4, "0")),
        "",
    )


def _overlap_ratio(sample: Column, members: Column, if_empty: Column) -> Column:
    return coalesce(
        try_divide(size(array_intersect(sample, members)), size(sample)), if_empty
    )
