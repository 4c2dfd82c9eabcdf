"""Line-level near-duplicate removal using an exact set-similarity join in Spark SQL.

The join implements PPJoin (Xiao et al., 2008). With tokens sorted by ascending frequency, similar
lines must share a prefix token, have similar sizes, and have enough tokens left after the shared
one. A bitmap filter (Sandes et al., 2017) also bounds their symmetric difference. The filters have
no false negatives, and candidate pairs are verified against the actual tokens.

A line only needs one earlier match, so pair generation is deferred as long as possible:

1. An aggregation deduplicates lines with identical token sets.
2. A semi-join finds the few lines that pass the filters with any other, without generating pairs.
3. Each candidate is verified against one earlier line, which resolves most of a duplicate cluster.
4. Only unresolved lines are compared with all of their candidates.

Skewed tokens, which appear in very many prefixes, skip step 2 and are salted in steps 3 and 4.
"""

import math
import operator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
    xxhash64,
)

from cellgauge.functions.columns import columns
from cellgauge.llm.staging import staged
from cellgauge.operators.joins import LookupTable
from cellgauge.workspace import default_settings

# Hash bits used to bucket token counts, which bounds the size of the rarity table. The join is
# exact under any global token ordering, so collisions only affect performance.
RARITY_BITS = 18
# Tokens in more line prefixes than this are salted across tasks. Does not affect results.
LINES_PER_SALT = 100_000

_LEVELS_PER_DOUBLING = 4
# The rarity table is built in chunks of 2**12 bytes.
_PIECE_BITS = 12
# Size Spark's codegen hash map to fit every bucket, avoiding fallback to the regular hash map.
_ROOMY_MAP = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(RARITY_BITS + 1)
}
# Lines with at least this many distinct tokens use a 256-bit bitmap instead of a 64-bit one.
_WIDE_BITMAP_WORDS = 72
# Every 2**6 tokens in a line add one to its prefix length and to the required prefix overlap.
_EXTENSION_SHIFT = 6
_TIE_BREAKING_BITS = 2**40 - 1
_QUARTERS = ["quarter1", "quarter2", "quarter3"]
_SKETCH = ["size", "bitmap", *_QUARTERS]
_DOCUMENT = ["doc_id", "version"]
# Digests can collide across billions of lines, so the key also includes the bitmap.
_WORD_SET = ["digest", "bitmap"]


def deduplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line anywhere in the corpus.

    Lines are lowercased and tokenized on spaces and tabs. Two lines match if their token sets have
    a Jaccard similarity of at least ``threshold``. Lines are ordered by ``doc_id``, then by line
    number; the earlier match may itself be removed.

    Returns every row with the updated ``text`` and ``removed_lines`` (zero-based line numbers). An
    existing ``removed_lines`` column is overwritten; other columns are preserved. Blank lines are
    kept, null text stays null, and text with every line removed becomes empty. Texts and lines are
    never truncated. Null IDs sort first, different texts with the same ID are ordered by hash, and
    duplicate rows are treated as one document and all get the same result.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("threshold must be between 0.1 and 1")
    passthrough = struct(
        *columns(documents.drop("text", "removed_lines").columns)
    ).alias("row")
    docs = documents.select(
        "doc_id", xxhash64("text").alias("version"), "text", passthrough
    )
    duplicates = _find_duplicate_lines(
        docs.drop("row"), Fraction(threshold).limit_denominator(10_000)
    )

    removed_indices = col("numbers")
    lines = col("lines")
    flagged = _group_by_document(duplicates).attach(docs, "left")
    flagged = flagged.withColumn(
        "lines", when(removed_indices.isNotNull(), split("text", "\n"))
    )
    retained_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), removed_indices
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: lines[i]), "\n"
    )
    result = flagged.select(
        "row.*",
        when(removed_indices.isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(removed_indices, array().cast("array<int>")).alias("removed_lines"),
    )
    return result.select(
        *columns(documents.drop("removed_lines").columns), "removed_lines"
    )


def _find_duplicate_lines(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the location (``place``) of each line that matches an earlier line."""
    min_ranks, level_codes = _levels(docs.sparkSession)
    sketches = staged(
        _build_line_sketches(docs, _build_rarity_table(docs, level_codes), threshold),
        "line-sketches",
    )
    first_occurrence = F.min(struct("place", "line_id")).alias("first")
    groups = sketches.groupBy(*_WORD_SET).agg(
        first_occurrence, count("*").alias("copies")
    )
    with_first = LookupTable(groups.filter("copies > 1"), _WORD_SET).attach(
        sketches, "left"
    )
    distinct_lines = with_first.filter(
        coalesce("first.line_id", "line_id") == col("line_id")
    )
    exact_duplicates = with_first.filter(col("place") != col("first.place"))

    candidates = _find_candidates(
        distinct_lines, _find_skewed_tokens(distinct_lines, min_ranks), threshold
    )
    candidates = candidates.join(sketches.select("line_id", "place"), "line_id").drop(
        "line_id"
    )
    near_duplicates = _verify_candidates(
        docs, staged(candidates, "suspect-lines"), threshold
    )
    return exact_duplicates.select("place").union(near_duplicates)


def _normalized_lines() -> Column:
    """Split ``text`` into lowercase lines, replacing tabs and carriage returns with spaces."""
    text = col("text")
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    normalized = when(has_tab_or_cr, translate(text, "\t\r", "  ")).otherwise(text)
    return split(lower(normalized), "\n")


def _words(line_col: str) -> Column:
    """Tokenize a line from :func:`_normalized_lines`. Extra spaces produce empty tokens."""
    return split(line_col, " ")


def _bucket(token_hash: Column) -> Column:
    return shiftrightunsigned(token_hash, 64 - RARITY_BITS).cast("int")


def _levels(spark: SparkSession) -> tuple[list[int], bytes]:
    """Return the minimum token rank and the one-byte code for each frequency level.

    Hashing is the cheapest way to convert a byte to a number in SQL, so the 256 byte values are
    assigned to levels in hash order.
    """
    code = unhex(lpad(F.hex("id"), 2, "0"))
    min_rank = xxhash64(code).bitwiseAND(~_TIE_BREAKING_BITS)
    min_ranks, level_codes = zip(
        *sorted(spark.range(0, 256, 1, 1).select(min_rank, code).collect())
    )
    return list(min_ranks), b"".join(level_codes)


def _build_rarity_table(docs: DataFrame, level_codes: bytes) -> Column:
    """Build a binary literal with one byte per bucket, encoding its corpus-wide frequency level.

    SQL byte positions are 1-based and position 0 is read as 1, so buckets 0 and 1 share a byte.
    """
    tokens = docs.select(explode(_normalized_lines()).alias("line")).select(
        explode(_words("line"))
    )
    token_buckets = tokens.select(
        greatest(_bucket(xxhash64("col")), lit(1)).alias("bucket")
    )
    all_buckets = docs.sparkSession.range(1, 1 << RARITY_BITS, 1, 1).select(
        col("id").cast("int")
    )
    level = floor(_LEVELS_PER_DOUBLING * log2(count("*"))).cast("int")
    chunks = (
        token_buckets.union(all_buckets)
        .groupBy("bucket")
        .agg(substring(lit(level_codes), level + 1, 1).alias("code"))
        .groupBy(shiftright("bucket", _PIECE_BITS))
        .agg(expr("listagg(code) WITHIN GROUP (ORDER BY bucket)"))
    )
    with default_settings(docs.sparkSession, _ROOMY_MAP):
        return lit(b"".join(chunk for _, chunk in sorted(chunks.collect())))


def _build_line_sketches(
    docs: DataFrame, rarity_table: Column, threshold: Fraction
) -> DataFrame:
    """Compute the digest, size, bitmaps and prefix used to filter each non-blank line.

    Spark evaluates lambdas and their inputs without codegen, so each step gets its own column.
    """

    def token_rank(token_hash: Column) -> Column:
        level = xxhash64(substring(rarity_table, _bucket(token_hash), 1))
        return level.bitwiseXOR(token_hash.bitwiseAND(_TIE_BREAKING_BITS))

    # Pass the document hash through a generator so it is not recomputed for every line.
    documents = docs.select(inline(array(struct(*_DOCUMENT))), "text")
    lines = documents.select(
        *_DOCUMENT, posexplode(_normalized_lines()).alias("number", "line")
    )
    hashes = array_distinct(transform(_words("line"), lambda token: xxhash64(token)))
    hashed = lines.filter(trim("line") != "").select(
        struct(*_DOCUMENT, "number").alias("place"),
        array_remove(hashes, xxhash64(lit(""))).alias("hashes"),
    )

    size = F.size("hashes").cast("bigint")
    num = threshold.numerator
    denom = threshold.denominator
    is_wide = size >= _WIDE_BITMAP_WORDS
    # Sort three sentinels in with the hashes to find where each quarter of the hash range ends.
    sentinels = [lit(bound << 62).cast("bigint") for bound in (-1, 0, 1)]
    with_sentinels = sort_array(concat("hashes", array(*sentinels)))
    positions = [
        lit(0),
        *[array_position("fenced", sentinel) for sentinel in sentinels],
        size + 4,
    ]
    bounds = [col("edges")[n] for n in range(5)]
    quarters = [
        F.slice("fenced", low + 1, high - low - 1) for low, high in pairwise(bounds)
    ]
    # A generator keeps the slicing in codegen and avoids boxing the slices for the lambda.
    groups = explode(array(when(is_wide, array(*quarters)).otherwise(array("hashes"))))
    bitmaps = [get("bitmaps", n) for n in range(4)]
    prefix_length = (
        floor(size * (denom - num) / denom) + 1 + shiftright(size, _EXTENSION_SHIFT)
    )
    prefix = F.slice(
        sort_array(transform("hashes", token_rank)), 1, prefix_length.cast("int")
    )
    return (
        hashed.withColumn("fenced", with_sentinels)
        .withColumn(
            "edges", when(is_wide, array(*[pos.cast("int") for pos in positions]))
        )
        .withColumn("groups", groups)
        .withColumn("bitmaps", transform("groups", _bitmap))
        .select(
            monotonically_increasing_id().alias("line_id"),
            "place",
            xxhash64("fenced").alias("digest"),
            size.alias("size"),
            when(is_wide, _xor_bitmaps(bitmaps)).otherwise(bitmaps[0]).alias("bitmap"),
            *[
                when(is_wide, bitmap).alias(name)
                for bitmap, name in zip(bitmaps, _QUARTERS)
            ],
            prefix.alias("prefix"),
        )
    )


def _bitmap(hashes: Column) -> Column:
    """Build a 64-bit bitmap in which each token toggles one bit.

    The Hamming distance between bitmaps is a lower bound on the sets' symmetric difference.
    """
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")

    def toggle_bit(acc: Column, token_hash: Column) -> Column:
        return acc.bitwiseXOR(call_function("shiftleft", one, F.hash(token_hash)))

    return aggregate(hashes, zero, toggle_bit)


def _xor_bitmaps(bitmaps: list[Column]) -> Column:
    return reduce(lambda acc, bitmap: acc.bitwiseXOR(bitmap), bitmaps)


def _prefix_extension() -> Column:
    return shiftright(least("a.size", "b.size"), _EXTENSION_SHIFT)


def _may_match(threshold: Fraction) -> Column:
    """Build the prefix, length, positional and bitmap filters on prefix entries ``a`` and ``b``."""
    num = threshold.numerator
    denom = threshold.denominator
    size_a, size_b = col("a.size"), col("b.size")
    remaining_tokens = least(size_a - col("a.position"), size_b - col("b.position"))

    def within_hamming_bound(xor_bitmaps: list[Column]) -> Column:
        distance = reduce(operator.add, map(bit_count, xor_bitmaps))
        return distance * (denom + num) <= (size_a + size_b) * (denom - num)

    bitmap, *quarters = [
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in _SKETCH[1:]
    ]
    return (
        (col("a.token") == col("b.token"))
        & within_hamming_bound([bitmap])
        & (least(size_a, size_b) * denom >= greatest(size_a, size_b) * num)
        & (
            (remaining_tokens + _prefix_extension()) * (denom + num)
            >= (size_a + size_b) * num
        )
        & coalesce(
            within_hamming_bound([*quarters, _xor_bitmaps([bitmap, *quarters])]),
            lit(True),
        )
    )


def _find_skewed_tokens(distinct_lines: DataFrame, min_ranks: list[int]) -> LookupTable:
    """Return prefix tokens that need multiple ``salts``. Only frequent tokens need counting."""
    rank_cutoff = min_ranks[
        math.floor(_LEVELS_PER_DOUBLING * math.log2(LINES_PER_SALT))
    ]
    tokens = distinct_lines.select(explode("prefix").alias("rank")).filter(
        col("rank") >= rank_cutoff
    )
    num_salts = ceil(count("*") / LINES_PER_SALT).cast("int").alias("salts")
    salt_counts = tokens.groupBy(F.hash("rank").alias("token")).agg(num_salts)
    return LookupTable(salt_counts.filter(col("salts") > 1), ["token"])


def _find_candidates(
    distinct_lines: DataFrame, skewed_tokens: LookupTable, threshold: Fraction
) -> DataFrame:
    """Return prefix entries that have a skewed token or pass the filters with any other line.

    Both sides of the self-join are identical, so the data is shuffled only once.
    """
    prefix = posexplode("prefix").alias("position", "token")
    entries = distinct_lines.select("line_id", *_SKETCH, prefix).withColumn(
        "token", F.hash("token")
    )
    unskewed = skewed_tokens.attach(entries, "left_anti")
    join_condition = _may_match(threshold) & (col("a.line_id") != col("b.line_id"))
    matched = unskewed.alias("a").join(
        unskewed.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return matched.withColumn("salts", lit(1)).unionByName(
        skewed_tokens.attach(entries)
    )


def _assign_salt(entries: DataFrame) -> DataFrame:
    return entries.withColumn("salt", pmod(F.hash("place"), col("salts")))


def _replicate_across_salts(entries: DataFrame) -> DataFrame:
    return entries.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the location (``place``) of each candidate verified to match an earlier line."""
    lines = staged(_lookup_lines(docs, candidates), "suspect-texts")

    def generate_pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
        may_match_earlier = _may_match(threshold) & (col("b.place") < col("a.place"))
        same_salt = col("a.salt") == col("b.salt")
        pairs = later.alias("a").join(earlier.alias("b"), may_match_earlier & same_salt)
        return pairs.groupBy(
            "a.place",
            col("b.place").alias("other"),
            (col("a.size") + col("b.size")).alias("sizes"),
            _prefix_extension().alias("extension"),
        ).count()

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        with_text = pairs.join(lines, "place").join(
            lines.toDF("other", "other_line"), "other"
        )
        overlap = F.size(
            array_remove(array_intersect(_words("line"), _words("other_line")), "")
        )
        num = threshold.numerator
        denom = threshold.denominator
        return with_text.filter(overlap >= col("sizes") * num / (denom + num)).select(
            "place"
        )

    earliest = F.min(struct("place", "position", "salts", *_SKETCH)).alias("entry")
    first_per_token = (
        candidates.groupBy("token").agg(earliest).select("token", "entry.*")
    )
    best_pair = F.min(struct(-col("count"), "other", "sizes")).alias("pair")
    initial_pairs = generate_pairs(
        _assign_salt(candidates), _replicate_across_salts(first_per_token)
    )
    best_pairs = initial_pairs.groupBy("place").agg(best_pair).select("place", "pair.*")
    resolved = staged(verify_pairs(best_pairs), "settled-lines")

    unresolved = candidates.join(resolved, "place", "left_anti")
    remaining_pairs = generate_pairs(
        _replicate_across_salts(unresolved), _assign_salt(candidates)
    )
    return resolved.union(
        verify_pairs(remaining_pairs.filter(col("count") > col("extension")))
    )


def _lookup_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Return the normalized ``line`` text for each distinct location in ``places``."""
    matched_docs = _group_by_document(places).attach(docs)
    # Bind the split text to a lambda argument so it is computed once, not once per line number.
    selected_lines = transform(
        array(_normalized_lines()),
        lambda lines: transform(
            "numbers", lambda i: struct(i.alias("number"), lines[i].alias("line"))
        ),
    )
    lines = matched_docs.select(*_DOCUMENT, inline(selected_lines[0]))
    return lines.select(struct(*_DOCUMENT, "number").alias("place"), "line")


def _group_by_document(places: DataFrame) -> LookupTable:
    """Collect sorted line ``numbers`` per document. Document length bounds the array size."""
    line_numbers = sort_array(collect_set("number")).alias("numbers")
    return LookupTable(
        places.select("place.*").groupBy(*_DOCUMENT).agg(line_numbers), _DOCUMENT
    )
