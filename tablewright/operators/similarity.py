"""Exact set similarity self-join on Jaccard similarity (intersection size over union size).

The join uses prefix filtering. Tokens are ordered globally by ascending frequency. Two similar sets differ in few
tokens, so their first shared token comes early in both. It is therefore enough to index each set by its first few
tokens and compare the sets in the same posting list. Very common tokens sort last and are rarely indexed.

In a large table even rare tokens have long posting lists. When comparing a list's pairs would cost more than
splitting it, the list is split by the second shared token, which comes early for the same reason, and so on. Each
split multiplies the entries, so a list that fits in one task is shuffled once, with its sets, and is split and
compared locally. Only oversized lists are split by further shuffles, and compared in bounded tiles if they stay long.
No match is lost, and per-task memory does not grow with the table.

Within a list, a host is an entry that can be the smaller set of a pair, and the entries it is compared with are its
guests. In spanning mode, each list that is split picks a leader, and the sets connected to it are its followers.
"""

from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from tablewright.errors import DeclarationError
from tablewright.frames import union_all
from tablewright.operators.joins import enrich
from tablewright.operators.python_models import apply_arrow_model
from tablewright.operators.set_lists import PairingRules, pairs_in_lists
from tablewright.session import materialize

# One more posting list entry costs about as much as pruning this many candidate pairs.
_PAIRS_PER_ENTRY = 128
_MOST_SPLITS = 5
_TILE_SIDE = 4096
# The equivalent of `_PAIRS_PER_ENTRY` within a task, where nothing is shuffled.
_PAIRS_PER_HELD_ENTRY = 16
# Copying a set to each of its posting lists is quadratic in its size, so larger sets are shuffled as bitmaps instead.
_MAX_INLINE_SET_SIZE = 128

# An entry indexes a set by `signature`: a hash of a size class and the tokens assumed shared, the last at position `at`.
# `reach` is the maximum overlap left after skipping its other earlier tokens. `mask0` and `mask1` are a bitmap of all tokens.
_SET_COLUMNS = ["id", "size", "mask0", "mask1"]
_ORDERED_PAIR_EXPRS = ["least(one, other) AS one", "greatest(one, other) AS other"]


def find_similar_pairs(
    sets: DataFrame, threshold: float, *, spanning: bool = False
) -> DataFrame:
    """Return each pair `one` < `other` with a `similarity` of at least `threshold`, given a unique `id` and its `tokens`.

    Null and duplicate tokens are ignored, and an empty set matches nothing. With `spanning`, pairs that are already
    connected transitively may be omitted. The connected components are the same, and the number of pairs in a large
    one is linear in its size instead of quadratic.
    """
    if not 0 < threshold <= 1:
        raise DeclarationError("a similarity threshold lies above 0, and at most at 1")
    exact_threshold = Fraction(str(threshold))
    sets = materialize(
        sets.selectExpr("id", "array_distinct(array_compact(tokens)) AS tokens")
    )
    ranked_sets = materialize(_rank_tokens_by_frequency(sets))

    entries = _extend_prefixes(
        _assign_size_classes(ranked_sets, exact_threshold), exact_threshold
    )
    list_stats = entries.groupBy("signature").agg(
        F.sum("size").alias("tokens"), F.max("size").alias("largest")
    )
    is_oversized = f"tokens > {_TILE_SIDE**2 // 2} OR largest > {_MAX_INLINE_SET_SIZE}"
    oversized_lists = materialize(list_stats.filter(is_oversized).select("signature"))

    local_entries = enrich(
        entries.filter(f"size <= {_MAX_INLINE_SET_SIZE}"),
        oversized_lists,
        "signature",
        how="left_anti",
    )
    pairs = materialize(
        _find_pairs_within_tasks(local_entries, exact_threshold, spanning)
    )
    if not oversized_lists.isEmpty():
        oversized_entries = enrich(
            entries.drop("ranks"), oversized_lists, "signature", how="left_semi"
        )
        pairs = pairs.unionByName(
            _find_pairs_across_tasks(
                oversized_entries,
                ranked_sets.select("id", "ranks"),
                exact_threshold,
                spanning,
            )
        )
    return pairs.distinct()


def _find_pairs_within_tasks(
    entries: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Find the similar pairs in posting lists that each fit in one task."""
    posting_lists = entries.select(
        "signature", "id", "at", "at_home", "ranks"
    ).repartition("signature")
    posting_lists = posting_lists.sortWithinPartitions("signature").withColumn(
        "lot", xxhash64("id")
    )
    find_pairs = partial(
        pairs_in_lists,
        PairingRules(threshold, spanning, _PAIRS_PER_HELD_ENTRY, _MOST_SPLITS),
    )
    schema = entries.selectExpr(
        "id AS one", "id AS other", "0D AS similarity"
    ).schema.toNullable()
    return apply_arrow_model(posting_lists, find_pairs, schema).selectExpr(
        *_ORDERED_PAIR_EXPRS, "similarity"
    )


def _find_pairs_across_tasks(
    entries: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Find the similar pairs in posting lists of any size."""
    leaf_entries, candidates = [], []
    for num_shared in count(1):
        entries = materialize(_with_list_sizes(entries, threshold, num_shared))
        leaf_entries.append(entries.filter("NOT crowded"))
        if not entries.filter("crowded").count():
            break
        to_split = entries.filter("crowded")
        if spanning:
            to_split = materialize(
                _with_similarity(
                    to_split, sets, threshold, "id", "leader", verdict="follows"
                )
            )
            candidates.append(
                to_split.filter("follows AND id != leader").selectExpr(
                    "id AS one", "leader AS other"
                )
            )
        entries = _extend_prefixes(enrich(to_split, sets, "id"), threshold).drop(
            "ranks"
        )

    pairs = (
        union_all(
            [
                *candidates,
                _find_tiled_candidate_pairs(union_all(leaf_entries), threshold),
            ]
        )
        .selectExpr(*_ORDERED_PAIR_EXPRS)
        .distinct()
    )
    return (
        _with_similarity(pairs, sets, threshold, "one", "other", verdict="similar")
        .filter("similar")
        .drop("similar")
    )


def _min_count_sql(fraction: Fraction, count_sql: str) -> str:
    """Build SQL for `ceil(fraction * count_sql)` using exact integer arithmetic."""
    return f"(({count_sql}) * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator}"


def _rank_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set's tokens as sorted `ranks` in the global frequency order. Every token has a unique rank."""
    tokens = sets.selectExpr("id", "explode(tokens) AS token")
    token_counts = tokens.groupBy("token").count().orderBy("count", "token")
    token_ranks = materialize(
        token_counts.select("token", monotonically_increasing_id().alias("rank"))
    )
    ranked_tokens = enrich(tokens, token_ranks, "token").withColumn(
        "hash", xxhash64("rank")
    )
    masks = [
        f"bit_xor(shiftleft(bigint(bit_get(hash, 6) = {half}), int(hash & 63))) AS mask{half}"
        for half in (0, 1)
    ]
    sorted_ranks = "sort_array(collect_list(rank)) AS ranks"
    return ranked_tokens.groupBy("id").agg(
        *map(expr, ["int(count(*)) AS size", *masks, sorted_ranks])
    )


def _assign_size_classes(ranked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its own size class and those of smaller possible matches.

    A pair is compared in the size class of its smaller set.
    """
    own_class, min_class = (
        f"length(bin({size}))" for size in ("size", _min_count_sql(threshold, "size"))
    )
    size_classes = ranked_sets.selectExpr(
        "*", f"explode(sequence({min_class}, {own_class})) AS signature"
    )
    return size_classes.selectExpr(
        "*",
        f"signature = {own_class} AS at_home",
        "-1 AS at",
        "size AS reach",
        "false AS follows",
    )


def _extend_prefixes(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each entry into one row per token that could be the next shared one.

    `is_host` flags the entries that can match a set at least as large as their own.
    """
    max_skips = f"int(reach - {_min_count_sql(threshold, 'size')})"
    exploded = entries.selectExpr(
        "*", f"posexplode(slice(ranks, at + 2, {max_skips} + 1)) AS (passed, rank)"
    )
    prefix_exprs = [
        "xxhash64(signature, rank) AS signature",
        "at + 1 + passed AS at",
        "reach - passed AS reach",
    ]
    is_host = f"at_home AND reach >= {_min_count_sql(2 * threshold / (1 + threshold), 'size')} AS is_host"
    return exploded.selectExpr(
        *_SET_COLUMNS, "ranks", *prefix_exprs, "at_home", "follows"
    ).selectExpr("*", is_host)


def _with_list_sizes(
    entries: DataFrame, threshold: Fraction, num_shared: int
) -> DataFrame:
    """Add each posting list's counts, `leader` and `crowded` (needs splitting) flag, dropping lists with no pairs.

    Followers of the same leader are already connected through it, so their pairs are not counted. A list is not
    split if two of its sets could meet the threshold with only the `num_shared` tokens matched so far.
    """
    list_stats = entries.groupBy("signature").agg(
        expr("count_if(is_host AND NOT follows) AS hosts"),
        expr("count_if(is_host AND follows) AS following_hosts"),
        expr("count_if(NOT follows) AS guests"),
        expr("count_if(follows) AS following_guests"),
        expr("min_by(id, xxhash64(id, signature)) AS leader"),
        expr(
            f"sum(1 + reach - {_min_count_sql(threshold, 'size')}) AS entries_if_split"
        ),
        expr(
            f"min({_min_count_sql(2 * threshold / (1 + threshold), 'size')}) FILTER (WHERE is_host) AS least_shared"
        ),
    )
    pair_count = "(double(hosts) * (guests + following_guests - 1) + double(following_hosts) * guests)"
    can_split = f"{num_shared <= _MOST_SPLITS} AND least_shared > {num_shared}"
    should_split = (
        f"{can_split} AND {pair_count} > {_PAIRS_PER_ENTRY} * entries_if_split"
    )
    list_stats = list_stats.filter(f"{pair_count} > 0").withColumn(
        "crowded", expr(should_split)
    )
    return enrich(
        entries,
        list_stats.drop("entries_if_split", "least_shared"),
        "signature",
        how="inner",
    )


def _find_tiled_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the pairs in each posting list that pass the positional (`reach`) and bitmap filters.

    The bitmap filter relies on a token in only one of two sets flipping one bit.
    """

    def assign_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        """Hash each entry to one band of its own role and replicate it across the other's. Follower bands come last."""
        own_bands, own_follower_bands, other_bands, other_follower_bands = (
            f"int(ceil({prefix}{name} / {_TILE_SIDE}))"
            for name in (role, other_role)
            for prefix in ("", "following_")
        )
        band_expr = f"IF(follows, {own_bands} + pmod(hash(id), {own_follower_bands}), pmod(hash(id), {own_bands})) AS band_of_{role}"
        replicate_expr = f"posexplode(array_repeat(0, {other_bands} + IF(follows, 0, {other_follower_bands}))) AS (band_of_{other_role}, unused)"
        return df.selectExpr(
            "signature",
            band_expr,
            replicate_expr,
            *[f"{name} AS {role}_{name}" for name in (*_SET_COLUMNS, "reach")],
        )

    hosts = assign_tiles(entries.filter("is_host"), "hosts", "guests")
    guests = assign_tiles(entries, "guests", "hosts")
    min_overlap = _min_count_sql(
        threshold / (1 + threshold), "hosts_size + guests_size"
    )
    hamming_distance = (
        "bit_count(hosts_mask0 ^ guests_mask0) + bit_count(hosts_mask1 ^ guests_mask1)"
    )
    return (
        hosts.join(guests, ["signature", "band_of_hosts", "band_of_guests"])
        .filter(f"{hamming_distance} <= hosts_size + guests_size - 2 * ({min_overlap})")
        .filter(f"least(hosts_reach, guests_reach) >= {min_overlap}")
        .filter(
            "hosts_size < guests_size OR hosts_size = guests_size AND hosts_id < guests_id"
        )
        .selectExpr("hosts_id AS one", "guests_id AS other")
    )


def _with_similarity(
    rows: DataFrame, sets: DataFrame, threshold: Fraction, *ids: str, verdict: str
) -> DataFrame:
    """Add the Jaccard `similarity` of the two sets referenced by the `ids` columns.

    The boolean column named by `verdict` is true if the pair meets the threshold, using exact arithmetic.
    """
    for ranks_column, id_column in zip(("ours", "theirs"), ids, strict=True):
        rows = enrich(rows, sets.toDF(id_column, ranks_column), id_column)
    rows = rows.withColumn("in_both", expr("size(array_intersect(ours, theirs))"))
    union_size = "size(ours) + size(theirs) - in_both"
    result_exprs = {
        "similarity": f"in_both / ({union_size})",
        verdict: f"in_both >= {_min_count_sql(threshold, union_size)}",
    }
    return rows.withColumns(
        {name: expr(sql) for name, sql in result_exprs.items()}
    ).drop("ours", "theirs", "in_both")
