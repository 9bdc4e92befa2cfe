"""Remove near-duplicate lines with an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008) with the bitmap filter of Sandes, Teodoro and
Melo (2020), implemented with DataFrame operations only:

1. Deduplicate identical lines, keeping the first occurrence.
2. Count word frequencies over the distinct lines, and sort each line's words rarest first.
3. Self-join the lines on a short prefix of that order, in which similar lines must share a word.
   Length, positional and bitmap filters in the join condition prune most pairs.
4. Verify the candidate pairs with the Jaccard similarity of the full sets.

Words are represented by 64-bit hashes, truncated to 32 bits in steps 2 and 3. Words whose truncated
hashes collide still count separately, so truncation can add candidates but never miss a pair.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skysieve.llm.grouping import broadcast_if_small
from skysieve.storage import ScratchSpace, checkpoint, staged

# Number of hash buckets (cells) for word counts. Bounds the lookup table that every task reads.
COUNT_CELLS = 2**21
# The high bits of a word's hash select its bucket. The word's code replaces them with the bucket's
# frequency rank and keeps the low bits, so words in one bucket get separate posting lists.
_HASH_BITS = 32
# A word that occurs at least this often may belong to a large cluster of near duplicates.
_HOT_WORD_THRESHOLD = 128
# Minimum word count to split a posting list into line-size bands, and the size ratio between bands.
_BANDED, _BAND_RATIO = 32, 1.4
# A line with more distinct words than this gets a bitmap of twice the width.
_LONG_LINE_WORDS = 56
# Column name -> line count. Each column holds the lowest word code with at least that count.
_FREQUENCY_THRESHOLDS = {"shared": 2, "banded": _BANDED, "crowded": _HOT_WORD_THRESHOLD}
# Sort key for lines. ``variant`` distinguishes different texts with the same ``doc_id``.
_LINE_KEY = ("doc_id", "variant", "line_no")
_POSTING_COLUMNS = ("id", "size", "bits", "more_bits", "position", "word")


def remove_similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Remove every line whose set of words is at least ``percent`` % similar to an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Matches are
    computed against the input, so a removed line still causes its own later matches to be removed.
    Blank lines are always kept, and long lines are compared without truncation.

    Returns every row with its ``text`` rewritten, plus ``n_lines`` (the original number of
    non-blank lines) and ``n_removed``. Other columns pass through, unless they have one of these
    names. A null text stays null. Rows with a null ``doc_id`` are not compared and are left
    unchanged. Duplicate rows count as one document and get the same result; different texts with
    the same ``doc_id`` are ordered by their hash.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    with ScratchSpace(documents.sparkSession) as scratch:
        with staged(_distinct_lines(texts)) as hashed_lines:
            signatures = scratch.table(_compute_signatures(hashed_lines, percent))

        def find_duplicate_ids(pairs: DataFrame) -> DataFrame:
            ids = _verify_pairs(
                scratch.table(pairs.distinct()), signatures, texts, percent, scratch
            )
            return _materialize(ids, scratch)

        # One match is enough to remove a line. Comparing against each hot word's first line
        # resolves large clusters of near duplicates without generating all of their pairs.
        resolved_ids = find_duplicate_ids(
            _hot_word_candidate_pairs(signatures, percent, scratch)
        )
        flagged = signatures.join(
            resolved_ids.withColumn("settled", lit(True)), "id", "left"
        )
        unresolved = flagged.filter("settled IS NULL")
        resolved_postings = _build_postings(
            signatures.join(resolved_ids, "id", "semi"), "crowded"
        ).select(*_POSTING_COLUMNS)
        cross_pairs = _find_candidate_pairs(
            _build_postings(unresolved, "crowded"),
            _materialize(resolved_postings, scratch),
            percent,
        )
        remaining_postings = _build_postings(flagged).filter(
            "settled IS NULL OR word < crowded"
        )
        duplicate_ids = find_duplicate_ids(
            cross_pairs.union(_candidate_pairs_by_size(remaining_postings, percent))
        )
        kept_lines = unresolved.join(duplicate_ids, "id", "anti")
        return _rebuild_texts(
            documents, checkpoint(_group_kept_lines_by_text(kept_lines))
        )


def _materialize(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Write a numeric DataFrame to scratch storage, and add a broadcast hint if it is small."""
    table = scratch.table(df)
    return broadcast_if_small(table, 16 * len(table.columns) * table.count())


def _split_lines(texts: DataFrame) -> DataFrame:
    keyed = texts.select("doc_id", F.hash("text").alias("variant"), "text")
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return keyed.select("doc_id", "variant", lines)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, aggregating an empty array to evaluate ``value`` once per row."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _has_words(line: Column) -> Column:
    return (F.ascii(line) > 0x20) | line.rlike(r"[^ \t-\r]")


def _word_hashes() -> Column:
    """Return the distinct word hashes of the ``line`` column."""
    line = col("line")
    # Splitting on a single character is much faster than splitting on a regex.
    has_other_whitespace = reduce(or_, map(line.contains, "\t\v\f\r"))
    words = split(
        when(has_other_whitespace, regexp_replace(line, r"[\t-\r]", " ")).otherwise(
            line
        ),
        " ",
    )
    hashes = transform(words, lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's first occurrence, with 32-bit ``hashes`` of its distinct words."""
    lines = _split_lines(texts).filter(_has_words(col("line")))
    digests = {"digest": xxhash64("line"), "check": F.hash("line")}
    deduplicated = _keep_first_occurrence(lines.withColumns(digests), *digests)
    truncated_hashes = transform(
        _word_hashes(), lambda h: shiftright(h, _HASH_BITS).cast("int")
    )
    return deduplicated.select(
        monotonically_increasing_id().alias("id"),
        *_LINE_KEY,
        truncated_hashes.alias("hashes"),
    )


def _cell_offset_bits() -> int:
    """Return the number of hash bits below the bucket index."""
    return _HASH_BITS - (COUNT_CELLS - 1).bit_length()


def _build_word_order(hashed_lines: DataFrame) -> DataFrame:
    """Build a single-row lookup table for ordering words by frequency.

    It holds the ``_FREQUENCY_THRESHOLDS`` columns and the per-bucket XOR ``masks`` that convert
    word hashes to codes.
    """
    spark = hashed_lines.sparkSession
    offset_bits = _cell_offset_bits()
    # A task emits one count per bucket regardless of input size, so fewer tasks shuffle less data.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) // 8
    coalesced = hashed_lines.coalesce(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )
    words = coalesced.selectExpr("explode(hashes) AS hash")
    bucket_counts = words.groupBy(
        shiftrightunsigned("hash", offset_bits).alias("cell")
    ).count()

    def min_code(rank: str) -> str:
        return f"(shiftleft({rank}, {offset_bits}) - {2 ** (_HASH_BITS - 1)})"

    int_max = 2**31 - 1
    by_count = (
        f"sort_array(collect_list(shiftleft(least(count, {int_max}), 32) | cell))"
    )
    ranked = f"transform({by_count}, (entry, rank) -> shiftleft(entry, 32) | rank)"
    bucket_ranks = bucket_counts.selectExpr(
        f"sort_array({ranked}) AS entries",
        *(
            f"{min_code(f'count_if(count < {n})')} AS {name}"
            for name, n in _FREQUENCY_THRESHOLDS.items()
        ),
    )
    mask = f"int({min_code(f'entry & {int_max}')}) ^ shiftleft(int(entry >> 32), {offset_bits})"
    # Empty buckets are never looked up, so they are backfilled with the next bucket's mask.
    gap = "int((entry >> 32) - coalesce(get(entries, n - 1) >> 32, -1))"
    masks = f"flatten(transform(entries, (entry, n) -> array_repeat({mask}, {gap})))"
    return bucket_ranks.selectExpr(f"{masks} AS masks", *_FREQUENCY_THRESHOLDS)


def _compute_signatures(hashed_lines: DataFrame, percent: int) -> DataFrame:
    """Compute each line's ``size`` in distinct words, its ``prefix`` codes and its bitmap.

    Each word flips one of 64 ``bits``. That is too few for long lines, where half of the words also
    flip their bit in ``more_bits``. Every row also carries the ``_FREQUENCY_THRESHOLDS`` columns.
    """
    word_order = checkpoint(_build_word_order(hashed_lines))
    thresholds = word_order.select(*_FREQUENCY_THRESHOLDS).first().asDict()
    # Spark interprets lambdas (no codegen), so each operation adds cost for every word in the corpus.
    codes = f"transform(hashes, h -> coalesce(masks[shiftrightunsigned(h, {_cell_offset_bits()})] ^ h, 0))"
    prefix_length = f"int(size(hashes) * {100 - percent}L DIV 100) + 1"
    bitmap_expr = "aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft({}, h))".format
    # A lambda cannot reference a subquery directly, but Spark inlines a single-use column into it.
    return hashed_lines.withColumn(
        "masks", word_order.select("masks").scalar()
    ).selectExpr(
        "id",
        *_LINE_KEY,
        "bigint(size(hashes)) AS size",
        f"{bitmap_expr('1L')} AS bits",
        f"IF(size(hashes) > {_LONG_LINE_WORDS}, {bitmap_expr('bigint(h >>> 31)')}, NULL) AS more_bits",
        f"slice(sort_array({codes}), 1, {prefix_length}) AS prefix",
        *(f"{code} AS {name}" for name, code in thresholds.items()),
    )


def _keep_first_occurrence(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``_LINE_KEY``."""
    other_columns = [name for name in df.columns if name not in (*keys, *_LINE_KEY)]
    first = F.min(struct(*_LINE_KEY, *other_columns)).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, "first.*")


def _build_postings(
    signatures: DataFrame, threshold_column: str = "shared"
) -> DataFrame:
    """Explode prefixes into one row per word whose code is at least ``threshold_column``."""
    postings = signatures.select(
        "*", posexplode("prefix").alias("position", "word")
    ).drop("prefix")
    return postings.filter(col("word") >= col(threshold_column))


def _hot_word_candidate_pairs(
    signatures: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Find candidate pairs between the first line of each hot word's posting list and the rest."""
    hot_postings = _build_postings(signatures, "crowded")
    # Every min_by picks the same row. Ties within the first document do not affect the result.
    aggregates = (
        min_by(name, "doc_id").alias(name)
        for name in _POSTING_COLUMNS
        if name != "word"
    )
    first_postings = hot_postings.groupBy("word").agg(*aggregates)
    return _find_candidate_pairs(
        hot_postings, _materialize(first_postings, scratch), percent
    )


def _candidate_pairs_by_size(postings: DataFrame, percent: int) -> DataFrame:
    """Self-join the postings to find all candidate pairs, with a shorter prefix for the smaller line.

    Long posting lists are split into size bands. The smaller line is replicated to every band in
    which the length and positional filters allow a match.
    """

    def band_expr(size: str) -> str:
        return f"IF(word < banded, 0, int(ln({size}) / ln({_BAND_RATIO}D)))"

    max_size = f"({100 + percent} * (size - position) DIV {percent} - size)"
    larger = postings.withColumn("band", expr(band_expr("size")))
    smaller = postings.filter(f"{max_size} >= size").withColumn(
        "band",
        expr(f"explode_outer(sequence({band_expr('size')}, {band_expr(max_size)}))"),
    )
    larger, smaller = (
        side.withColumn("word", expr(f"band * {2**_HASH_BITS} + word"))
        for side in (larger, smaller)
    )
    is_smaller = "other_size <= size AND (other_size < size OR other_id < id)"
    return _find_candidate_pairs(larger, smaller, percent, is_smaller)


def _find_candidate_pairs(
    postings: DataFrame,
    other_postings: DataFrame,
    percent: int,
    pair_filter: str = "id != other_id",
) -> DataFrame:
    """Return the id pairs of lines that share a prefix word and pass all filters."""
    other_postings = other_postings.select(
        *(col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS)
    )
    total_size = "(size + other_size)"
    length_filter = (
        f"100 * other_size >= {percent} * size AND 100 * size >= {percent} * other_size"
    )
    max_overlap = "least(size - position, other_size - other_position)"
    positional_filter = f"{100 + percent} * {max_overlap} >= {percent} * {total_size}"
    more_bits_xor = "coalesce(more_bits ^ other_more_bits, 0L)"
    hamming_distance = (
        f"(bit_count({more_bits_xor}) + bit_count({more_bits_xor} ^ bits ^ other_bits))"
    )
    bitmap_filter = (
        f"{100 + percent} * {hamming_distance} <= {100 - percent} * {total_size}"
    )
    join_condition = expr(
        f"word = other_word AND {bitmap_filter} AND {length_filter} AND {positional_filter} AND {pair_filter}"
    )
    return postings.join(other_postings, join_condition).select("id", "other_id")


def _verify_pairs(
    pairs: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    percent: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the id of the later line of each pair that meets the Jaccard threshold."""
    ids = _materialize(
        pairs.selectExpr("explode(array(id, other_id)) AS id").distinct(), scratch
    )
    line_keys = _materialize(
        signatures.select("id", *_LINE_KEY).join(ids, "id", "semi"), scratch
    )
    lines = _split_lines(texts.join(line_keys, "doc_id", "semi"))
    candidates = lines.join(line_keys, list(_LINE_KEY)).dropDuplicates(["id"])
    words = _word_hashes().alias("words")
    candidates = scratch.table(
        candidates.select("id", struct(*_LINE_KEY).alias("place"), words)
    )
    other_candidates = candidates.toDF("other_id", "other_place", "other_words")
    pairs_with_words = pairs.join(candidates, "id").join(other_candidates, "other_id")
    overlap = "size(array_intersect(words, other_words))"
    total_size = "(size(words) + size(other_words))"
    matches = pairs_with_words.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * {total_size}"
    )
    return matches.selectExpr("IF(place > other_place, id, other_id) AS id").distinct()


def _group_kept_lines_by_text(kept_lines: DataFrame) -> DataFrame:
    """Collect each text's ``kept`` line numbers, packing them into 64-bit masks for the shuffle."""
    masks = kept_lines.groupBy("doc_id", "variant", expr("line_no & -64 AS base")).agg(
        expr("bit_or(shiftleft(1L, line_no)) AS mask"), F.max("line_no").alias("last")
    )
    line_numbers = expr("filter(sequence(base, last), n -> getbit(mask, n - base) = 1)")
    return masks.groupBy("doc_id", "variant").agg(
        flatten(collect_list(line_numbers)).alias("kept")
    )


def _rebuild_texts(documents: DataFrame, kept_by_text: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``kept_by_text``."""
    (n_bytes,) = kept_by_text.selectExpr(
        "coalesce(sum(64 + 4 * size(kept)), 0)"
    ).first()
    df = documents.select(
        struct("*").alias("row"), "doc_id", F.hash("text").alias("variant")
    ).join(broadcast_if_small(kept_by_text, n_bytes), ["doc_id", "variant"], "left")

    def filter_lines(lines: Column) -> Column:
        indices = sequence(lit(0), F.size(lines) - 1)
        blank_indices = F.filter(indices, lambda i: ~_has_words(lines[i]))
        kept_indices = sort_array(concat(blank_indices, coalesce("kept", array())))
        output_indices = when(col("doc_id").isNull(), indices).otherwise(kept_indices)
        return struct(
            transform(output_indices, lambda i: lines[i]).alias("lines"),
            F.size(lines).alias("n_all"),
            F.size(blank_indices).alias("n_blank"),
        )

    lines = split(coalesce("row.text", lit("")), "\n")
    df = df.select("row", _let(lines, filter_lines).alias("new"))
    row = (
        col("row")
        .withField(
            "text", when(col("row.text").isNotNull(), array_join("new.lines", "\n"))
        )
        .withField("n_lines", expr("bigint(new.n_all - new.n_blank)"))
        .withField("n_removed", expr("bigint(new.n_all - size(new.lines))"))
    )
    return df.select(row.alias("row")).select("row.*")
