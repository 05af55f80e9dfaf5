"""Corpus-wide exact and near-duplicate line removal, using only Spark's built-in functions.

1. Normalise each line to its lowercase words. Identical lines become one node, which records its first occurrence.
2. Add an edge between nodes whose word-level edit similarity meets the threshold. Any two such nodes share one of
   their rarest n-grams, so blocking on those n-grams finds every edge.
3. Compare nodes that share a SimHash block first. This connects clusters of near-duplicates, so their remaining pairs
   can be skipped. SimHash is never used to reject a pair.
4. Keep only the first occurrence in each connected component.

Words are encoded as 32-bit hashes. Two distinct words collide with a probability of about one in four billion, which
is the only way an edit can be missed.

More n-grams recur as a corpus grows, so buckets and candidate pairs grow superlinearly. They are processed in batches,
each of which uses about as much disk space as the word hashes of all lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, expr, first, lit

from reelrank.llm.components import (
    connected_components,
    materialize_with_hot_keys,
    build_pending_tiles,
)
from reelrank.llm.frames import pack_rows, row_hash, unpack_rows
from reelrank.operators.sizing import MeasuredTable, measure
from reelrank.operators.skew import HotKeys, lookup_join, salted_join, with_hot_totals
from reelrank.settings import require_at_least, require_between
from reelrank.sources.scratch import ScratchWorkspace

_WORD = r"(?U)\w+"
# Matches any word separator that is not already a single space.
_GAP = r"(?U)\W(?:\W+|(?<! ))"
# Short lines get lower IDs and become bucket leaders, since they have the least content beyond what members share.
_SERIAL = "shiftleft(bigint(8 * log2(size(codes))), 55) + monotonically_increasing_id()"
_WORD_CODES = 60_000
_PIECE_WORDS = 256
_PHRASE_WORDS = 3
_COUNTERS = 1 << 15
_MASK_PARTS = 4
_LINES_PER_DRAW = 64
# Sample one in this many lines to detect frequent n-grams. The most frequent ones fill at most 5% of the bitmap.
_LINES_PER_PHRASE_DRAW = 16
_BITMAP_BITS = 1 << 21
_MOST_RECURRING = _BITMAP_BITS // 20
# The short-line band gets over half of all words, because its longest lines also fall in the long-line band.
_SHORT_SHARE = 0.55
_FEWEST_WORDS_PER_TURN = 100_000_000
# Approximate size of one bucket member during tiling, measured in words.
_WORDS_PER_MEMBER = 48
# Number of preceding buckets that a line records in each of its buckets.
_BUCKETS_RECALLED = 4
# Size threshold for large buckets, in which pairs far outnumber lines.
_CROWD = 32

# Each 64-bit sum packs the vote counts for four SimHash bits into 16-bit lanes. Word hashes are reduced modulo
# `_WORD_CODES` and about half of those values vote for any given bit, so even a line containing all of them never
# overflows into a lane's top bit.
_LANE_ONES = 0x0001_0001_0001_0001
_LOWER_LANE_TOPS = 0x0000_8000_8000_8000
_LANE_TOPS = _LOWER_LANE_TOPS - (1 << 63)

# Votes are first pre-aggregated for a few words per row in 4-bit lanes, whose top bit also stays clear.
_NIBBLE_ONES = 0x1111_1111_1111_1111
_WORDS_PER_ROW = 7


@dataclass(frozen=True)
class LineDedupParams:
    """Parameters for line deduplication. Two lines match if word insertions, deletions or substitutions turn one into
    the other while leaving at least `percent` percent of the longer line unchanged.

    The other fields affect performance only, never the result. SimHashes have `bits` bits, split into blocks of
    `block_bits`. Each task compares about `block_lines` lines against as many others.
    """

    percent: int = 80
    bits: int = 256
    block_bits: int = 32
    block_lines: int = 1024

    def __post_init__(self) -> None:
        require_between("percent", self.percent, 1, 99)
        require_at_least("block_lines", self.block_lines, 1)
        if self.bits < 64 or self.bits % 64:
            raise ValueError(f"bits must be a multiple of 64, not {self.bits}")
        if self.block_bits not in (8, 16, 32):
            raise ValueError(f"block_bits must be 8, 16 or 32, not {self.block_bits}")

    @property
    def fewest_words(self) -> int:
        """Minimum word count for fuzzy matching. Shorter lines allow no edits and match only exact duplicates."""
        return math.ceil(100 / (100 - self.percent)) - 1


def deduplicate_lines(
    docs: DataFrame, params: LineDedupParams = LineDedupParams()
) -> DataFrame:
    """Remove duplicate lines from the `text` of `docs` (doc_id, text), adding the original `n_lines` and `n_removed`.

    Lines are split on line feeds. The retained occurrence is the earliest one in the document with the smallest ID
    (nulls last); ties on ID are broken by a hash of the text. Lines without a letter, digit or underscore are always
    kept. Null text stays null, and both null and empty texts have zero lines. Rows with the same ID and text are
    treated as one document and get the same result. A text becomes empty if all of its lines are removed.
    """
    doc_key = row_hash("doc_id", "text")
    with ScratchWorkspace(docs.sparkSession, "line-dedup") as work:
        # A checkpoint copies each `codes` array as one block, whereas Parquet would encode and decode every element.
        # It also pins the generated node IDs, which take less space in a shuffle than hashes.
        lines = work.checkpoint(distinct_lines(docs).withColumn("node", expr(_SERIAL)))
        clustered = lines.join(
            _find_components(lines, params, work).frame.hint("shuffle_hash"),
            "node",
            "left",
        )
        first_occurrences = clustered.groupBy(coalesce("component", "node")).agg(
            F.min("place").alias("place")
        )
        retained_lines = work.result(
            first_occurrences.groupBy("place.doc_key").agg(
                collect_list("place.line_no").alias("kept")
            )
        )

    rows = salted_join(
        pack_rows(docs, doc_key=doc_key), retained_lines, "doc_key", "left"
    )
    lines_sql = r"if(row.text != '', split(row.text, '\n'), array()) AS lines"
    rows = rows.selectExpr("row", "coalesce(kept, array()) AS kept", lines_sql)
    non_word_lines_sql = f"filter(array_except(sequence(0, size(lines)), kept), i -> NOT get(lines, i) RLIKE r'{_WORD}')"
    rows = rows.selectExpr(
        "row", "lines", f"sort_array(concat(kept, {non_word_lines_sql})) AS kept"
    )
    text_sql = r"if(row.text IS NULL, NULL, array_join(transform(kept, i -> lines[i]), '\n')) AS text"
    counts_sql = (
        "bigint(size(lines)) AS n_lines, bigint(size(lines) - size(kept)) AS n_removed"
    )
    # The generator blocks predicate pushdown, which would rewrite a downstream filter to re-split the text per line.
    rows = rows.selectExpr("row", f"inline(array(struct({text_sql}, {counts_sql})))")
    return unpack_rows(
        rows, **{name: col(name) for name in ("text", "n_lines", "n_removed")}
    )


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one `node` per distinct normalised line, with its word hashes (`codes`) and first occurrence (`place`)."""
    codes_sql = "transform(split(words, ' '), word -> hash(word))"
    position_sql = (
        "struct(doc_id IS NULL AS unnamed, doc_id, doc_key, line_no) AS place"
    )
    return (
        docs.select("doc_id", row_hash("doc_id", "text").alias("doc_key"), "text")
        .selectExpr(
            "doc_id", "doc_key", r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .selectExpr(
            position_sql, f"trim(regexp_replace(lower(line), r'{_GAP}', ' ')) AS words"
        )
        .selectExpr(
            "xxhash64(words) AS node",
            f"if(words = '', array(), {codes_sql}) AS codes",
            "place",
        )
        .groupBy("node")
        .agg(first("codes").alias("codes"), F.min("place").alias("place"))
        .filter("size(codes) > 0")
    )


def compute_simhashes(lines: DataFrame, bits: int) -> DataFrame:
    """Return each `node` with its word count (`words`) and its `simhash` as an array of 64-bit integers.

    A bit is set if it is set in the hashes of more than half of the line's distinct words.
    """
    parts = range(bits // 64)
    lanes = range(16)
    slots = range(_WORDS_PER_ROW)
    reduced_codes = f"transform(codes, code -> smallint(pmod(code, {_WORD_CODES}) - {_WORD_CODES // 2}))"
    codes = (f"get(codes, start + {slot}) AS code{slot}" for slot in slots)
    hashes = (
        f"nvl2(code{slot}, xxhash64(part * {_WORD_CODES} + code{slot}), 0L) AS hash{slot}"
        for slot in slots
    )
    nibbles = (
        " + ".join(
            f"(shiftrightunsigned(hash{slot}, {bit}) & {_NIBBLE_ONES}L)"
            for slot in slots
        )
        + f" AS nibbles{bit}"
        for bit in range(4)
    )
    vote_sums = (
        f"sum(shiftrightunsigned(nibbles{lane % 4}, {lane - lane % 4}) & {15 * _LANE_ONES}L) AS votes{lane}"
        for lane in lanes
    )
    threshold = f"(size(codes) div 2) * {_LANE_ONES}L + {_LOWER_LANE_TOPS}L AS half"
    # Subtracting the votes flips a lane's top bit when they exceed half the distinct word count.
    top_bits = (
        f"((half - votes{lane}) ^ {_LOWER_LANE_TOPS}L) & {_LANE_TOPS}L"
        for lane in lanes
    )
    majority_bits = " | ".join(
        f"shiftrightunsigned({top_bit}, {15 - lane})"
        for lane, top_bit in zip(lanes, top_bits)
    )
    ordered_parts = ", ".join(
        f"max(if(part = {part}, majorities, NULL))" for part in parts
    )

    # Repartition first so votes are summed without another shuffle; a line's codes are smaller than its vote sums.
    # Each 64-bit part gets its own rows, which keeps the generated methods short enough for the JVM to compile.
    group_cols = ["node", "words", "half", "part"]
    return (
        lines.selectExpr(
            "node", "size(codes) AS words", f"array_distinct({reduced_codes}) AS codes"
        )
        .repartition("node")
        .selectExpr("*", threshold, f"explode(sequence(0, {parts[-1]})) AS part")
        .selectExpr(
            "*", f"explode(sequence(0, size(codes) - 1, {_WORDS_PER_ROW})) AS start"
        )
        .selectExpr(*group_cols, *codes)
        .selectExpr(*group_cols, *hashes)
        .selectExpr(*group_cols, *nibbles)
        .groupBy(*group_cols)
        .agg(*map(expr, vote_sums))
        .selectExpr("node", "words", "part", f"{majority_bits} AS majorities")
        .groupBy("node", "words")
        .agg(expr(f"array({ordered_parts}) AS simhash"))
    )


def _find_components(
    lines: DataFrame, params: LineDedupParams, work: ScratchWorkspace
) -> MeasuredTable:
    """Return the connected components of the near-duplicate graph.

    Lines that share a rare n-gram form a bucket. Each line is first compared only with the leaders of its buckets and
    SimHash blocks, which is enough to connect a cluster of near-duplicates. Lines still in different components are
    then compared against the whole bucket.
    """
    lines = lines.selectExpr("node", "size(codes) AS words", "codes").filter(
        f"words >= {params.fewest_words}"
    )
    lengths = sorted(lines.groupBy("words").agg(F.sum("words")).collect())
    word_budget = max(_FEWEST_WORDS_PER_TURN, sum(total for _, total in lengths))
    members = _phrase_buckets(lines, lengths, params, work)
    multi_pair_members = members.frame.filter("count > 2")
    masks = measure(_build_word_bitmasks(lines), work.store)

    simhashes = work.store(
        compute_simhashes(_filter_by_nodes(lines, multi_pair_members), params.bits)
    )
    block_keys = (
        f"(shiftrightunsigned(simhash[{start // 64}], {start % 64}) & {(1 << params.block_bits) - 1}L) + {start << 32}L"
        for start in range(0, params.bits, params.block_bits)
    )
    simhash_members = _build_buckets(simhashes, f"array({', '.join(block_keys)})", work)
    leader_pairs = _join_pair_lines(
        _deduplicate_pairs(
            members.frame.drop("band").union(simhash_members).filter("node != other"),
            work,
        ),
        masks,
    )
    leader_pairs = _to_verify(leader_pairs.filter(_passes_prefilter(params)), work)
    components = connected_components(
        _verify_pairs(leader_pairs, lines, word_budget, params, work), work
    )

    hot_keys = HotKeys.among(
        multi_pair_members.filter("node = other"), "bucket", members.totals["heaviest"]
    )
    candidates = []
    for batch in _turns(
        multi_pair_members,
        members.totals["crowded"] * _WORDS_PER_MEMBER,
        word_budget,
        "bucket",
    ):
        with ScratchWorkspace(lines.sparkSession, "line-tiles") as batch_work:
            if sides := build_pending_tiles(
                batch_work.store(_with_bucket_history(batch)),
                hot_keys,
                components,
                params.block_lines,
                batch_work,
            ):
                candidates.append(
                    _to_verify(
                        _find_tile_candidate_pairs(
                            sides, lines, masks, params, batch_work
                        ),
                        work,
                    )
                )
    if not candidates:
        return components
    pairs = (
        candidates[0]
        if len(candidates) == 1
        else _to_verify(
            reduce(DataFrame.union, (table.frame for table in candidates)), work
        )
    )
    new_edges = measure(
        _verify_pairs(pairs, lines, word_budget, params, work), work.store
    )
    return (
        connected_components(new_edges.frame.union(components.frame), work)
        if new_edges.rows
        else components
    )


def _turns(rows: DataFrame, words: int, room: int, key: str) -> list[DataFrame]:
    """Split `rows`, whose total size is `words` words, by the hash of `key` into batches of about `room` words."""
    num_batches = math.ceil(words / room)
    return (
        [
            rows.filter(f"pmod(xxhash64({key}), {num_batches}) = {i}")
            for i in range(num_batches)
        ]
        if num_batches > 1
        else [rows]
    )


def _phrase_buckets(
    lines: DataFrame,
    lengths: list[tuple[int, int]],
    params: LineDedupParams,
    work: ScratchWorkspace,
) -> MeasuredTable:
    """Bucket lines by rare n-gram. Short and long lines are processed separately to limit the n-grams on disk at once.

    The long-line `band` includes every line long enough to match one above the length cutoff. `lengths` is a sorted
    list of (line length, total words in lines of that length).
    """
    running_totals = list(accumulate(total for _, total in lengths))
    cutoff = next(
        (
            length
            for (length, _), cumulative in zip(lengths, running_totals)
            if cumulative >= _SHORT_SHARE * running_totals[-1]
        ),
        0,
    )
    bands = f"words <= {cutoff}", f"words * 100L > {cutoff * params.percent}"
    padded, rare_ngrams_sql = _select_rare_ngrams(lines, params, work)
    short_members, long_members = (
        _build_buckets(padded.filter(band), rare_ngrams_sql, work) for band in bands
    )
    totals = {"heaviest": "coalesce(max(count), 0)", "crowded": "count_if(count > 2)"}
    members = short_members.withColumn("band", lit(0)).union(
        long_members.withColumn("band", lit(1))
    )
    return measure(
        members.groupBy(*short_members.columns).agg(F.min("band").alias("band")),
        work.store,
        **totals,
    )


def _select_rare_ngrams(
    lines: DataFrame, params: LineDedupParams, work: ScratchWorkspace
) -> tuple[DataFrame, str]:
    """Return the padded lines and a SQL expression for their rarest n-grams, at least one of which any match shares.

    This is prefix filtering (Chaudhuri et al., 2006). One edit changes at most n n-grams, so under a global ordering,
    two matching lines must share an n-gram within a prefix one longer than the number their edits can change. A longer
    line allows more edits, but also adds more n-grams than those edits change.
    Any ordering finds the same edges. Sorting n-grams of rare words first keeps buckets small. Frequent n-grams sort
    last regardless of their words, so lines that only quote the same passage do not become candidates.
    """
    edit_percent = 100 - params.percent
    counter_index = f"code & {_COUNTERS - 1}"
    ngram_size = min(_PHRASE_WORDS, 99 // edit_percent)
    counts = dict(
        lines.selectExpr("explode(codes) AS code")
        .groupBy(expr(counter_index))
        .count()
        .collect()
    )
    log_frequency = f"{_array_literal_sql(counts.get(i, 0).bit_length() for i in range(_COUNTERS))}[{counter_index}]"

    # The high bits hold a word's log frequency and are summed over an n-gram, while the low bits mix the word hashes.
    weighted_codes = f"transform(codes, code -> shiftleft({log_frequency}, 48) | (code & {(1 << 32) - 1}L))"
    # Padding gives even the shortest line more n-grams than its edits can change. Pad tokens rank as very common words.
    padding = f"array_repeat({64 << 48}L, {ngram_size - 1})"
    ngrams, *shifted_slices = (
        f"slice(padded, {offset + 1}, words + {ngram_size - 1})"
        for offset in range(ngram_size)
    )
    for shifted in shifted_slices:
        ngrams = f"zip_with({ngrams}, {shifted}, (head, word) -> head + word + shiftleft(head & {(1 << 40) - 1}L, 4))"
    padded = lines.selectExpr(
        "node", "words", f"concat({padding}, {weighted_codes}, {padding}) AS padded"
    )
    if is_frequent := _frequent_ngram_predicate(padded, ngrams, work):
        ngrams = f"transform({ngrams}, phrase -> if({is_frequent}, phrase + {64 << 48}L, phrase))"
    return (
        padded,
        f"array_distinct(slice(sort_array({ngrams}), 1, int(words * {ngram_size * edit_percent}L div 100) + 1))",
    )


def _frequent_ngram_predicate(
    lines: DataFrame, ngrams_sql: str, work: ScratchWorkspace
) -> str | None:
    """Return a SQL predicate for whether `phrase` is frequent in a sample of the lines, or None if no n-gram is.

    The predicate is a bitmap lookup, so it can produce false positives.
    """
    sampled = lines.filter(
        f"pmod(hash(node), {_LINES_PER_PHRASE_DRAW}) = 0"
    ).selectExpr(f"explode({ngrams_sql}) AS phrase")
    # Most n-grams occur once, so partial aggregation before the shuffle would save nothing.
    counts = work.store(
        sampled.repartition("phrase").groupBy("phrase").count().filter("count > 2")
    )
    bitmap = [0] * (_BITMAP_BITS // 64)
    for ngram, _ in (
        counts.orderBy(desc("count"), "phrase").limit(_MOST_RECURRING).collect()
    ):
        part, bit = divmod(ngram % _BITMAP_BITS, 64)
        bitmap[part] |= 1 << bit if bit < 63 else -1 << bit
    if not any(bitmap):
        return None
    return f"shiftright({_array_literal_sql(bitmap)}[shiftright(phrase, 6) & {len(bitmap) - 1}], phrase & 63) & 1 = 1"


def _array_literal_sql(values: Iterable[int]) -> str:
    """Return SQL for a large bigint array. Splitting one string is much faster than parsing a literal per element."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"


def _build_buckets(
    lines: DataFrame, keys_sql: str, work: ScratchWorkspace
) -> DataFrame:
    """Bucket lines by shared key, returning each (`bucket`, `node`) with the bucket's `count` and leader (`other`).

    `keys_sql` gives each line's array of keys. Keys with identical sets of lines are merged into one bucket.
    """
    posting_exprs = f"explode({keys_sql}) AS bucket", "node"
    # Detect hot keys from a sample. This affects load balancing only, never the result.
    sample_counts = (
        lines.filter(f"pmod(hash(node), {_LINES_PER_DRAW}) = 0")
        .selectExpr(*posting_exprs)
        .groupBy("bucket")
        .count()
    )
    estimates = sample_counts.filter("count > 1").selectExpr(
        "bucket", f"count * {_LINES_PER_DRAW} AS count"
    )
    _, hot_keys = materialize_with_hot_keys(estimates, "bucket", work)
    regular_postings, hot_postings = hot_keys.split(lines.selectExpr(*posting_exprs))

    aggregates = {
        "count": "count(1)",
        "other": "min(node)",
        "content": "bit_xor(xxhash64(node))",
    }
    window_exprs = (
        f"{aggregate} OVER (PARTITION BY bucket) AS {name}"
        for name, aggregate in aggregates.items()
    )
    # Repartition explicitly: the window's own shuffle would also include each node's hash, which does not compress.
    members = regular_postings.repartition("bucket").selectExpr("*", *window_exprs)
    if hot_postings is not None:
        members = members.unionByName(
            with_hot_totals(hot_postings, "bucket", **aggregates)
        )
    return work.store(
        members.filter("count > 1")
        .selectExpr("content AS bucket", "node", "count", "other")
        .distinct()
    )


def _with_bucket_history(members: DataFrame) -> DataFrame:
    """Order each line's buckets by descending size and record the preceding few in `earlier`.

    `brings_words` marks the rows that get the line's word hashes attached. It is set only for large buckets among the
    line's first few, which bounds how often those hashes are shuffled.
    """
    window = "OVER (PARTITION BY node, band ORDER BY count DESC, bucket)"
    previous_buckets = ", ".join(
        f"lag(bucket, {offset + 1}) {window}" for offset in range(_BUCKETS_RECALLED)
    )
    needs_codes = f"count > {_CROWD} AND row_number() {window} <= {_BUCKETS_RECALLED} AS brings_words"
    return members.selectExpr(
        "bucket",
        "node",
        "1 AS weight",
        f"array({previous_buckets}) AS earlier",
        needs_codes,
    )


def _find_tile_candidate_pairs(
    sides: tuple[DataFrame, DataFrame],
    lines: DataFrame,
    masks: MeasuredTable,
    params: LineDedupParams,
    work: ScratchWorkspace,
) -> DataFrame:
    """Return candidate pairs from the output of `build_pending_tiles` applied to `_with_bucket_history`.

    Lines that share a passage share many buckets, so pairs already covered by an earlier bucket are skipped. When both
    lines have their word hashes attached, non-matching pairs are filtered out within the tile.
    """
    members_needing_codes = sides[1].filter("brings_words")
    line_codes = measure(
        _filter_by_nodes(
            lines.filter(f"words <= {_PIECE_WORDS}").drop("words"),
            members_needing_codes,
        ),
        work.store,
    )
    non_main_members, all_members = (
        side.join(masks.for_join, "node")
        .join(line_codes.for_join, "node", "left")
        .withColumn("codes", expr("if(brings_words, codes, NULL)"))
        for side in sides
    )
    is_cross_component = expr(
        "tile = other_tile AND component != other_component AND (other_component = main OR node > other)"
    )
    is_new = expr("arrays_overlap(earlier, other_earlier) IS NOT TRUE")
    may_match = expr("codes IS NULL OR other_codes IS NULL") | _within_edit_distance(
        params
    )
    return non_main_members.join(
        _rename_as_other(all_members),
        is_cross_component & _passes_prefilter(params) & is_new & may_match,
    )


def _build_word_bitmasks(lines: DataFrame) -> DataFrame:
    """Return each `node` with its word count (`words`) and a bitmask, in 64-bit parts, where each word sets one bit."""
    mask_exprs = (
        f"bit_or(if(pmod(shiftright(code, 6), {_MASK_PARTS}) = {part}, shiftleft(1L, code & 63), 0L)) AS mask{part}"
        for part in range(_MASK_PARTS)
    )
    return (
        lines.selectExpr("node", "words", "explode(codes) AS code")
        .groupBy("node", "words")
        .agg(*map(expr, mask_exprs))
    )


def _filter_by_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    return lines.join(
        nodes.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
    )


def _deduplicate_pairs(pairs: DataFrame, work: ScratchWorkspace) -> MeasuredTable:
    ordered = pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return measure(ordered.distinct(), work.store)


def _join_pair_lines(pairs: MeasuredTable, lines: MeasuredTable) -> DataFrame:
    other_lines = MeasuredTable(
        _rename_as_other(lines.frame), lines.size, lines.rows, {}
    )
    return lookup_join(
        lookup_join(pairs.frame, lines, "node", skew_from=pairs),
        other_lines,
        "other",
        skew_from=pairs,
    )


def _to_verify(pairs: DataFrame, work: ScratchWorkspace) -> MeasuredTable:
    """Like `_deduplicate_pairs`, but keep both line lengths and sum the longer ones into the `words` total."""
    node_exprs = "greatest(node, other) AS node", "least(node, other) AS other"
    length_exprs = (
        "greatest(words, other_words) AS words",
        "least(words, other_words) AS other_words",
    )
    return measure(
        pairs.selectExpr(*node_exprs, *length_exprs).distinct(),
        work.store,
        words="coalesce(sum(words), 0)",
    )


def _verify_pairs(
    pairs: MeasuredTable,
    lines: DataFrame,
    room: int,
    params: LineDedupParams,
    work: ScratchWorkspace,
) -> DataFrame:
    """Return the (node, other) pairs that meet the similarity threshold, verified in batches of about `room` words."""
    candidate_lines = measure(
        _filter_by_nodes(
            lines, pairs.frame.selectExpr("explode(array(node, other)) AS node")
        ),
        work.store,
    )
    edges = [
        _join_pair_lines(replace(pairs, frame=batch), candidate_lines)
        .filter(_within_edit_distance(params))
        .select("node", "other")
        for batch in _turns(
            pairs.frame.select("node", "other"), pairs.totals["words"], room, "node"
        )
    ]
    return (
        edges[0] if len(edges) == 1 else reduce(DataFrame.union, map(work.store, edges))
    )


def _within_edit_distance(params: LineDedupParams) -> Column:
    """Return a predicate for whether a pair's word-level edit distance is within the limit.

    Edit distance takes quadratic time, so cheaper bounds are checked first. Words missing from one line give a lower
    bound. Position-wise mismatches, or chunk-wise distances for long lines, give an upper bound.
    """
    max_edits = _max_edits_sql(params)
    max_length = "greatest(words, other_words)"
    has_min_overlap = _min_overlap_sql(
        params,
        "size(array_except(codes, other_codes))",
        "size(array_except(other_codes, codes))",
    )
    within_hamming = f"{max_length} - size(filter(codes, (code, seat) -> code <=> get(other_codes, seat))) <= {max_edits}"

    # Encode each word as one character so edits count words. Each line uses one placeholder for all unshared words.
    wide_char = f"decode(unhex(lpad(hex({0x10000} + seat), 8, '0')), 'UTF-32')"
    char_map = f"map_from_arrays(shared, transform(shared, (code, seat) -> if(seat < 253, chr(seat + 3), {wide_char})))"
    char_maps = (
        f"transform(array(array_intersect(codes, other_codes)), shared -> {char_map})"
    )
    encoded_lines = (
        f"array_join(transform({prefix}codes, code -> alphabet[code]), '', chr({placeholder})) AS {prefix}symbols"
        for placeholder, prefix in enumerate(("", "other_"), 1)
    )
    chunks = (
        f"substring(pair.{name}, start, {_PIECE_WORDS})"
        for name in ("symbols", "other_symbols")
    )
    chunk_starts = f"sequence(1, {max_length}, {_PIECE_WORDS})"
    upper_bound = f"aggregate({chunk_starts}, 0, (edits, start) -> edits + levenshtein({', '.join(chunks)}))"
    exact_check = f"levenshtein(pair.symbols, pair.other_symbols, {max_edits}) >= 0"
    distance_check = f"if(words > {4 * _PIECE_WORDS} AND {upper_bound} <= {max_edits}, true, {exact_check})"
    within_levenshtein = f"exists(transform({char_maps}, alphabet -> struct({', '.join(encoded_lines)})), pair -> {distance_check})"
    return expr(
        f"CASE WHEN NOT ({has_min_overlap}) THEN false WHEN {within_hamming} THEN true ELSE {within_levenshtein} END"
    )


def _rename_as_other(lines: DataFrame) -> DataFrame:
    return lines.toDF(
        *("other" if name == "node" else f"other_{name}" for name in lines.columns)
    )


def _max_edits_sql(params: LineDedupParams) -> str:
    return f"int(greatest(words, other_words) * {100 - params.percent}L div 100)"


def _min_overlap_sql(
    params: LineDedupParams, unmatched: str, other_unmatched: str
) -> str:
    """Return a SQL predicate for whether two lines overlap enough, given each one's number of unmatched words."""
    return f"greatest(words, other_words) - least(words - {unmatched}, other_words - {other_unmatched}) <= {_max_edits_sql(params)}"


def _passes_prefilter(params: LineDedupParams) -> Column:
    """Return a cheap pair filter on lengths and bitmasks. A bit set in only one mask implies an unmatched word."""
    unmatched_counts = (
        "("
        + " + ".join(
            f"bit_count({prefix}mask{part} & ~{other_prefix}mask{part})"
            for part in range(_MASK_PARTS)
        )
        + ")"
        for prefix, other_prefix in (("", "other_"), ("other_", ""))
    )
    return expr(
        f"abs(words - other_words) <= {_max_edits_sql(params)} AND {_min_overlap_sql(params, *unmatched_counts)}"
    )
