"""Neighbourhood collaborative filtering on DataFrames.

Ratings are ``(user, item, rating)`` with one row per pair.  Item mode
pairs items through the users who rated both; user mode pairs users through
shared items.  For an ordered pair ``(a, b)`` over their common raters:
``n`` is how many there are and ``s_a, s_b, s_ab, s_aa, s_bb`` are sums of
ratings, products and squares.  ``n_a`` and ``n_b`` count all ratings of
each entity and ``norm_a``, ``norm_b`` are the norms of their whole rating
vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .ranking import top_k, top_k_per_key

RANK_DIGITS = 9  # scores are rounded to this many places before ranking, so float noise never reorders ties


def ratings_from_counts(df: DataFrame, user: str = "usrid", item: str = "product_id",
                        value: str = "ordercount") -> DataFrame:
    """Order-count rows to ratings: null counts dropped, re-delivered copies
    counted once, the count as a double."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(user, item)
            .agg(F.max(F.col(value)).cast("double").alias("rating")))


def cap_ratings(ratings: DataFrame, user: str, item: str, k: int = 100,
                rank_col: str = "rank") -> DataFrame:
    """Each user's ``k`` highest ratings, ties to the smaller item."""
    return top_k_per_key(ratings, user, [F.col("rating").desc(), F.col(item).asc()], k, rank_col)


def entity_stats(ratings: DataFrame, entity: str) -> DataFrame:
    """Rating count and vector norm of every entity."""
    return ratings.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_e"),
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm_e"))


def _fits(col: str, kind: str = "int") -> Column:
    """Whether all values of a column are whole numbers of this kind."""
    return F.bool_and(F.expr(f"try_cast({col} as {kind}) <=> {col}"))


def pair_statistics(ratings: DataFrame, entity: str, via: str, max_rows_per_block: int = 1000,
                    pairs_per_task: int = 2_000_000, norms: bool = True, counts: bool = True, grouped: bool = False) -> DataFrame:
    """Sums over common raters for both orders of every co-rated pair.

    The raters of each ``via`` value are packed into lists, and every rating
    takes the lists of its value to the task of its entity, where they are
    unpacked and added up.  So pairs are never shuffled one by one, and what
    follows per entity ``a`` (its best neighbours) needs no shuffle either.  A
    value with more than ``max_rows_per_block`` ratings has several lists,
    joined apart.  ``counts`` adds ``n_a`` and ``n_b``, ``norms`` adds
    ``norm_a`` and ``norm_b``.

    With ``grouped``, a list goes once to each task instead of once to each of
    its entities.  That saves most where many entities share a value; what
    follows per entity needs a shuffle then."""
    own = [*(["n"] if counts else []), *(["sq"] if norms else [])]  # whole numbers pack well, so roots are taken at the end
    stats = ratings.groupBy(entity).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") * F.col("rating")).alias("sq"))
    sizes = ratings.groupBy(via).agg(F.count(F.lit(1)).alias("_size"))
    rows = stored(ratings.select(entity, via, "rating").join(stats.select(entity, *own), entity).join(sizes, via)
                  .withColumn("_lists", F.ceil(F.col("_size") / max_rows_per_block).cast("int")), "pair_ratings")
    narrow = {c: F.col(c).cast("int") for c in [entity, "rating", *own]}
    total, *fits = rows.agg(F.sum("_size"), *[_fits(c) for c in narrow]).first()
    total = total or 0
    names = ["b", "_rb", *[f"{c}_b" for c in own]]
    # Arrays of plain numbers are half as large as one of structs, and half of that if all fit into 32 bits; all collect
    # the same rows in the same order.
    packed = [(small if fit else F.col(c)).alias(name) for (c, small), fit, name in zip(narrow.items(), fits, names)]
    lists = (rows.select(via, F.pmod(F.xxhash64(entity), "_lists").cast("int").alias("_list"), *packed)
             .groupBy(via, "_list").agg(*[F.collect_list(c).alias(c) for c in names]))
    parts = -(-total // pairs_per_task) or 1
    mine = ["a", "_ra", *[f"{c}_a" for c in own]]
    each = rows.select(via, "_lists", *[F.col(c).alias(name) for c, name in zip(narrow, mine)])
    task = "a"
    if grouped:
        task = "_task"
        each = (each.groupBy(via, F.pmod(F.xxhash64("a"), F.lit(parts)).cast("int").alias(task))
                .agg(F.first("_lists").alias("_lists"), *[F.collect_list(c).alias(c) for c in mine]))
    each = each.withColumn("_list", F.explode(F.sequence(F.lit(0), F.col("_lists") - 1))).drop("_lists")
    met = each.join(lists, [via, "_list"]).drop(via, "_list").repartition(parts, task)
    if grouped:
        met = met.select(task, *names, F.inline(F.arrays_zip(*mine)))
    kinds = dict(rows.select(*[F.col(c).alias(name) for c, name in zip(narrow, names)]).dtypes)
    met = (met.select(*([task] if grouped else []), *mine, F.inline(F.arrays_zip(*names)))
           .withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()}).where("a != b"))
    ra, rb = F.col("_ra"), F.col("_rb")
    sums = met.groupBy(*([task] if grouped else []), "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(ra).alias("s_a"), F.sum(rb).alias("s_b"), F.sum(ra * rb).alias("s_ab"),
        F.sum(ra * ra).alias("s_aa"), F.sum(rb * rb).alias("s_bb"),
        *[F.first(f"{c}_{side}").alias(f"{c}_{side}") for c in own for side in "ab"]).drop("_task")
    return sums.withColumns({f"norm_{side}": F.sqrt(f"sq_{side}") for side in "ab"}).drop("sq_a", "sq_b") if norms else sums


def _div(num: Column, den: Column) -> Column:
    """Division that gives null, not an error or infinity, on a zero denominator."""
    return F.try_divide(num, F.when(den != 0, den))


def damped_cosine() -> Column:
    """Cosine over common raters, damped by ``n / (n_a * log10(n_b + 10))``;
    asymmetric in a and b."""
    return _div(F.col("s_ab"), F.sqrt(F.col("s_aa") * F.col("s_bb"))) * _div(
        F.col("n").cast("double"), F.col("n_a") * F.log10(F.col("n_b") + F.lit(10.0)))


def full_cosine() -> Column:
    """Dot product over the norms of the two whole rating vectors."""
    return _div(F.col("s_ab"), F.col("norm_a") * F.col("norm_b"))


def pearson(smoothing: float = 0.0) -> Column:
    """Pearson correlation over common raters; ``smoothing`` is added to
    the denominator (the user-based job adds 1)."""
    n = F.col("n").cast("double")
    num = n * F.col("s_ab") - F.col("s_a") * F.col("s_b")
    den = (F.sqrt(n * F.col("s_aa") - F.col("s_a") * F.col("s_a"))
           * F.sqrt(n * F.col("s_bb") - F.col("s_b") * F.col("s_b")))
    return _div(num, den + F.lit(smoothing))


def regularized_pearson(virtual_count: float = 10.0, prior: float = 0.0,
                        smoothing: float = 0.0) -> Column:
    """Pearson shrunk toward ``prior`` with weight ``n / (n + virtual_count)``."""
    w = F.col("n") / (F.col("n") + F.lit(virtual_count))
    return w * pearson(smoothing) + (F.lit(1.0) - w) * F.lit(prior)


def jaccard() -> Column:
    return _div(F.col("n").cast("double"), F.col("n_a") + F.col("n_b") - F.col("n"))


def nearest_neighbours(pairs: DataFrame, similarity: Column, k: int = 50) -> DataFrame:
    """Each entity's ``k`` most similar others as ``(a, b, similarity, rank)``;
    undefined similarities are dropped and ties go to the smaller id."""
    sims = (pairs.select("a", "b", F.round(similarity, RANK_DIGITS).alias("similarity"))
            .where(F.col("similarity").isNotNull() & ~F.isnan("similarity")))
    return top_k_per_key(sims, "a", [F.col("similarity").desc(), F.col("b").asc()], k)


def nearest_by_shared(ratings: DataFrame, entity: str, via: str, similarity: Column, lone: Column, lone_order: str | None = None,
                      lone_where: str = "true", k: int = 50, spare: int = 10, max_rows_per_block: int = 1000,
                      pairs_per_task: int = 1_000_000, pairs_per_round: int = 100_000_000) -> DataFrame:
    """The rows of :func:`nearest_neighbours` without pairing everybody who
    rated a popular ``via`` value.

    ``similarity`` reads the sums over common raters, ``n_a`` and ``n_b``.  Most
    pairs share only one value, and for such a pair it is known before they
    meet: ``lone``, from ``n_a`` and ``n_b``, if both ratings meet
    ``lone_where``; other such pairs must not score higher.  It has to be best
    where ``lone_order`` (``"n_b"``, or None if it is one constant) is lowest.

    - Two entities meet through every value that isn't the most popular one of
      both (in the manner of Bayardo et al., 2007).  If they have that one in
      common as well, it is added where they meet.
    - Pairs that share their most popular value alone are scored for its best
      ``k + spare`` raters only.
    - An entity whose last neighbour could be beaten by a rater outside that
      list is paired in full.  Few are: it takes a list full of raters with
      whom it shares more, but agrees less.

    As in :func:`pair_statistics`, raters travel in lists to the task of an
    entity, where its pairs are added up and ranked.  Pairs can grow faster than
    the ratings, so the entities take turns: a round has about
    ``pairs_per_round`` pairs, or 5 for each rating if that is more, and leaves
    only its neighbours on the disk."""
    fame = ratings.groupBy(via).agg(F.count(F.lit(1)).alias("_fame"))
    own = Window.partitionBy(entity)
    known = own.orderBy(F.desc("_fame"), via)
    rows = stored(ratings.select(entity, via, "rating").join(fame, via).select(
        via, F.col(entity).alias("a"), "rating", F.count(F.lit(1)).over(own).alias("n_a"),
        F.first(via).over(known).alias("_top_a"), F.first("rating").over(known).alias("_given_a")), "shared_ratings")
    top = F.col(via) == F.col("_top_a")
    sizes = rows.groupBy(via).agg(F.count_if(~top).alias("_rest"), F.count_if(top).alias("_tops"))
    total, given = sizes.agg(F.sum(F.col("_rest") * (F.col("_rest") + 2 * F.col("_tops")) + (k + spare) * F.col("_tops")),
                             F.sum(F.col("_rest") + F.col("_tops"))).first()
    mine = ["a", "rating", "n_a", "_top_a", "_given_a"]
    names = ["b", "_rb", "n_b", "_top_b", "_given_b"]
    sizes_of = rows.agg(*[F.struct(*[_fits(c, kind).alias(kind) for kind in ("smallint", "int")]) for c in mine]).first()
    packed = [F.collect_list(F.col(c).cast(next((kind for kind, fit in fits.asDict().items() if fit), dict(rows.dtypes)[c]))).alias(name)
              for c, name, fits in zip(mine, names, sizes_of)]

    blocks = {c: F.ceil(F.col(c) / max_rows_per_block).cast("int") for c in ("_rest", "_tops")}
    sizes = stored(sizes.withColumn("_size", F.col("_rest") + F.col("_tops")).withColumns(blocks), "rater_counts")
    sized = rows.join(sizes, via)
    # A value's lists of those who know a more popular one count from 0, the others' from -1 down.
    number = F.when(top, -1 - F.pmod(F.xxhash64("a"), "_tops")).otherwise(F.pmod(F.xxhash64("a"), "_rest")).cast("int")
    lists = stored(sized.withColumn("_list", number).groupBy(via, "_list").agg(*packed), "rater_lists")

    def meet(some: DataFrame, first_list: Column) -> DataFrame:
        wanted = F.sequence(first_list, F.greatest(F.col("_rest") - 1, F.lit(0)))
        return (some.join(sizes, via).select(via, *mine, F.explode(wanted).alias("_list")).join(lists, [via, "_list"])
                .select(*mine, F.lit(1).alias("_met"), *names))

    best = [F.col(lone_order.replace("n_b", "n_a")).asc()] if lone_order else []
    tops = rows.where(top).where(lone_where)
    listed = top_k_per_key(tops, via, [*best, F.col("a").asc()], k + spare, "_r")
    end = F.max(F.when(F.col("_r") == k + spare, F.struct(F.col("n_a").alias("n"), F.col("a").alias("b")))).alias("_end")
    first = stored(listed.groupBy(via).agg(*packed, end), "first_raters")
    kinds = dict(rows.select(*[F.col(c).alias(name) for c, name in zip(mine, names)]).dtypes)
    ra, rb = F.col("rating"), F.col("_rb")

    def add_up(met: DataFrame, parts: int) -> DataFrame:
        pairs = (met.repartition(parts, "a").select(*mine, "_met", F.inline(F.arrays_zip(*names)))
                 .withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()}).where("a != b")
                 .withColumns({c: F.col(c) * F.col("_met") for c in ("rating", "_rb")}))
        return pairs.groupBy("a", "b").agg(
            F.sum("_met").alias("n"), F.sum(ra).alias("s_a"), F.sum(rb).alias("s_b"), F.sum(ra * rb).alias("s_ab"),
            F.sum(ra * ra).alias("s_aa"), F.sum(rb * rb).alias("s_bb"),  # the others are the same in all rows of a pair
            *[F.max(c).alias(c) for c in ("n_a", "n_b", "_top_a", "_top_b", "_given_a", "_given_b")])

    def pruned(some: DataFrame, parts: int) -> DataFrame:
        alone = some.where(top).where(lone_where).join(first, via).select(*mine, F.lit(0).alias("_met"), *names)
        sums = add_up(meet(some, F.when(top, 0).otherwise(-F.col("_tops"))).unionByName(alone), parts)
        common, xa, xb = (F.col("_top_a") == F.col("_top_b")).cast("int"), F.col("_given_a"), F.col("_given_b")
        return sums.select("a", "b", "n_a", "n_b", *[(F.col(c) + common * x).alias(c) for c, x in (
            ("n", F.lit(1)), ("s_a", xa), ("s_b", xb), ("s_ab", xa * xb), ("s_aa", xa * xa), ("s_bb", xb * xb))])

    def in_rounds(some: DataFrame, pairs: int, sums: Callable[[DataFrame, int], DataFrame], name: str) -> DataFrame:
        rounds = -(-pairs // max(pairs_per_round, 5 * (given or 0))) or 1
        turn = F.pmod(F.xxhash64("a"), F.lit(rounds))
        return reduce(DataFrame.unionByName, [
            stored(nearest_neighbours(sums(some.where(turn == i), -(-pairs // (rounds * pairs_per_task)) or 1), similarity, k), name)
            for i in range(rounds)])

    found = in_rounds(rows, total or 0, pruned, "neighbours")

    # The best that a rater outside the list could reach.
    unseen = tops.join(first.where("_end is not null").select(via, "_end"), via).withColumn("n_b", F.col("_end.n")).select(
        "a", F.struct(F.round(lone, RANK_DIGITS).alias("s"), (-F.col("_end.b")).alias("i")).alias("_could"))
    last = found.where(F.col("rank") == k).select("a", F.struct(F.col("similarity").alias("s"), (-F.col("b")).alias("i")).alias("_last"))
    beaten = stored(unseen.join(last, "a", "left").where("_last is null or _last < _could").select("a"), "open_neighbours")
    again = rows.join(beaten, "a", "left_semi")
    pairs = again.join(sizes, via).agg(F.sum("_size")).first()[0]
    if pairs is None:
        return found
    full = in_rounds(again, pairs, lambda some, parts: add_up(meet(some, -F.col("_tops")), parts), "full_neighbours")
    return found.join(beaten, "a", "left_anti").unionByName(full)


def weighted_scores(weights: DataFrame, lists: DataFrame, exclude: DataFrame, key: str, target: str, item: str,
                    pairs_per_task: int = 1_000_000, max_excluded: int = 10_000) -> DataFrame:
    """``sum(sim * rating) / sum(sim)`` per (target, item) that ``exclude`` does
    not hold; zero weight sums give no row.

    ``weights`` has ``target``, ``key`` and one of ``similarity`` and ``rating``,
    ``lists`` has ``key``, ``item`` and the other.  A key's items travel as one
    list to the tasks of its targets, where they are added up, so what follows
    per target (its best items) needs no shuffle.  Excluded pairs join them as
    marked rows.  Of a target with more than ``max_excluded`` of these, only
    those that it could be given go there, so that no task gets them all."""
    value = "similarity" if "similarity" in lists.columns else "rating"
    scale = 10 ** RANK_DIGITS if value == "similarity" else 1  # rounded similarities are whole numbers of this unit
    whole = F.round(F.col(value) * scale)
    sizes = lists.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), _fits(item).alias("_item"),
                                   F.bool_and((whole.try_cast("int") / F.lit(float(scale))).eqNullSafe(F.col(value))).alias("_value"))
    total, narrow_item, narrow_value = (weights.groupBy(key).agg(F.count(F.lit(1)).alias("_m")).join(sizes, key)
                                        .agg(F.sum(F.col("_n") * F.col("_m")), F.bool_and("_item"), F.bool_and("_value")).first())
    packed = lists.groupBy(key).agg(F.collect_list(F.col(item).cast("int") if narrow_item else F.col(item)).alias("_items"),
                                    F.collect_list(whole.cast("int") if narrow_value else F.col(value)).alias("_values"))
    other = "rating" if value == "similarity" else "similarity"
    given = weights.select(key, target, other).join(packed, key).select(target, other, "_items", "_values")

    out = exclude.where(F.col(target).isNotNull() & F.col(item).isNotNull()).select(target, item)
    many = F.broadcast(out.groupBy(target).count().where(F.col("count") > max_excluded).select(target))
    busy = stored(weights.join(many, target, "left_semi").select(key, target), "busy_targets")
    could = busy.join(lists.select(key, item), key).select(target, item)
    out = out.join(many, target, "left_anti").unionByName(out.join(many, target, "left_semi").join(could, [target, item], "left_semi"))
    kinds = dict(given.dtypes)
    marks = out.select(target, F.lit(None).cast("double").alias(other), F.array(F.col(item).cast(kinds["_items"][6:-1])).alias("_items"),
                       F.lit(None).cast(kinds["_values"]).alias("_values"))
    rows = (given.unionByName(marks).repartition(-(-(total or 0) // pairs_per_task) or 1, target)
            .select(target, other, F.inline(F.arrays_zip("_items", F.coalesce("_values", F.array().cast(kinds["_values"])).alias("_values")))))
    got = F.col("_values") / F.lit(float(scale)) if narrow_value else F.col("_values")
    rows = rows.select(target, F.col("_items").cast(lists.schema[item].dataType).alias(item), other, got.alias(value))
    return (rows.groupBy(target, item)
            .agg(F.sum(F.col("similarity") * F.col("rating")).alias("_num"), F.sum("similarity").alias("_den"),
                 F.bool_or(F.col(other).isNull()).alias("_out"))
            .where(~F.col("_out"))
            .select(target, item, _div(F.col("_num"), F.col("_den")).alias("score"))
            .where(F.col("score").isNotNull()))


def rank_scores(scores: DataFrame, user: str, item: str, k: int) -> DataFrame:
    rounded = scores.withColumn("score", F.round("score", RANK_DIGITS))
    return top_k_per_key(rounded, user, [F.col("score").desc(), F.col(item).asc()], k)


def recommend_item_based(capped: DataFrame, neighbours: DataFrame, exclude: DataFrame,
                         user: str, item: str, k: int = 50) -> DataFrame:
    """Score items ``j`` for user ``u`` through the neighbour lists of the
    items ``u`` rated; ``exclude`` holds ``(user, item)`` pairs never to
    recommend."""
    scores = weighted_scores(capped.select(user, F.col(item).alias("a"), "rating"),
                             neighbours.select("a", F.col("b").alias(item), "similarity"), exclude, "a", user, item)
    return rank_scores(scores, user, item, k)


def recommend_user_based(capped: DataFrame, neighbours: DataFrame, exclude: DataFrame,
                         user: str, item: str, k: int = 50) -> DataFrame:
    """Push each user's ratings to the users on its neighbour list:
    ``score(v, i) = sum sim(u->v) r(u, i) / sum sim(u->v)`` over users ``u``
    listing ``v``."""
    scores = weighted_scores(neighbours.select(F.col("a").alias("_u"), F.col("b").alias(user), "similarity"),
                             capped.select(F.col(user).alias("_u"), item, "rating"), exclude, "_u", user, item)
    return rank_scores(scores, user, item, k)


def attach_group_stats(ratings: DataFrame, key: str) -> DataFrame:
    """Each rating with its key's count, sum and sum of squares; the group
    aggregate is partial before the shuffle and joined back on the key."""
    stats = ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.sum("rating").alias("rating_sum"),
        F.sum(F.col("rating") * F.col("rating")).alias("rating_sq_sum"))
    return ratings.join(stats, key)


def cosine_to_one(ratings: DataFrame, user: str, item: str, target: int, k: int) -> DataFrame:
    """The ``k`` users nearest to ``target`` by cosine of whole rating
    vectors, compared with every other user sharing an item."""
    mine = ratings.where(F.col(user) == F.lit(target)).select(item, F.col("rating").alias("_rt"))
    others = ratings.where(F.col(user) != F.lit(target))
    dots = (others.join(mine, item)
            .groupBy(user).agg(F.sum(F.col("rating") * F.col("_rt")).alias("_dot")))
    norms = entity_stats(ratings, user)
    target_norm = norms.where(F.col(user) == F.lit(target)).select("norm_e").scalar()
    cos = (dots.join(norms, user)
           .select(user, F.round(_div(F.col("_dot"), F.col("norm_e") * target_norm),
                                 RANK_DIGITS).alias("cosine"))
           .where(F.col("cosine").isNotNull()))
    return top_k(cos, [F.col("cosine").desc(), F.col(user).asc()], k)
