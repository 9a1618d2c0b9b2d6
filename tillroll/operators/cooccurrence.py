"""Co-occurrence counts: how many groups two members share, e.g. products on receipts or people in friend lists.

Counts are exact for groups of any size, and a large group's full set of member pairs is never shuffled:

* A *narrow* group (at most `narrow_rows` rows) is collected into an array and its pairs are counted within
  the task, at a bounded cost per input row. Map-side aggregation barely reduces a rare member's pairs, so a
  top-k search shuffles the array to that member's hash partition (`home`) and generates the pairs there.
* *Wide* groups stay as rows. Members of the same set of wide groups form an equivalence *class*. Prefix
  filtering lets a class that requires n shared groups skip its n - 1 largest when searching for candidates.
  Candidates are filtered within the task, first by bitmask, so only qualifying pairs are emitted. If many wide
  groups overlap at random, the number of comparisons is still quadratic in the number of classes.
* The *largest* wide group is only used for lookups and is never searched, so a receipt that contains
  every product adds work linear in its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import (
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    repartition_if_small,
)
from tillroll.operators.ranking import with_running_sums, top_per_group
from tillroll.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

NARROW_ROWS = 1_000
# Members in at most this many groups are *rare*; all others are *popular*.
RARE_GROUPS = 100
# Cap on popular members inlined as literals in the query plan. The rest are treated as rare, with the same result.
MAX_POPULAR = 5_000
# Classes sampled per wide group to compute a lower bound on the overlap of each class's top partners.
SCOUTED_CLASSES = 32
# A class in more wide groups than this is *ubiquitous*. Its long group list is not replicated per group.
MANY_GROUPS = 64
# Sentinel IDs for two virtual groups: one containing all classes, and one containing the ubiquitous classes.
EVERYONE, UBIQUITOUS = 0, -1


class Cooccurrence:
    """Co-occurrence counts for the non-null (`group`, `member`) pairs in `rows`. Duplicates are ignored."""

    def __init__(
        self, rows: DataFrame, group: str, member: str, narrow_rows: int = NARROW_ROWS
    ) -> None:
        rows = (
            rows.filter(F.isnotnull(group) & F.isnotnull(member))
            .select(group, member)
            .toDF("group", "member")
        )
        wide_groups, n_wide = materialize_with_count(
            rows.groupBy("group").count().filter(F.col("count") > narrow_rows)
        )
        self._wide = None
        if n_wide:
            ranked_groups = materialize(
                with_running_sums(wide_groups, [], ["count", "group"], number=F.lit(1))
            )
            rows = lookup_join(
                rows, ranked_groups, ["group"], "left", counted_in="count"
            )
            self._wide = _WideGroups(
                rows.filter("number IS NOT NULL").distinct(), n_wide
            )
            rows = rows.filter("number IS NULL")
        self._narrow, n_narrow = materialize_with_count(
            rows.groupBy("group")
            .agg(F.sort_array(F.collect_set("member")).alias("members"))
            .select("members")
        )
        self.n_groups = n_wide + n_narrow

    @cached_property
    def member_counts(self) -> DataFrame:
        """The number of groups containing each `member`, as `n_member`."""
        members = self._narrow.selectExpr("explode(members) AS member", "1 AS n")
        if self._wide is not None:
            members = members.unionByName(
                self._wide.members.selectExpr("member", "size(groups) AS n")
            )
        return materialize(members.groupBy("member").agg(F.sum("n").alias("n_member")))

    def with_member_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the group count for each side of a pair, as `n_member` and `n_partner`."""
        return _join_both_sides(pairs, self.member_counts, "n_member", "n_partner")

    def pairs(self, min_shared: int = 2, min_share: float = 0.0) -> DataFrame:
        """Return pairs (`member` < `partner`) meeting both thresholds, with `n_shared`, `n_member` and `n_partner`.

        A pair must share at least `min_shared` groups and at least a `min_share` fraction of each side's groups.
        `min_shared` must be at least 2, since 1 would enumerate every pair in every group.
        """
        if min_shared < 2:
            raise ValueError(f"min_shared must be at least 2, not {min_shared}")
        n_shared = F.col("n_shared")
        pairs = self._narrow_pairs().filter(n_shared >= min_shared)
        if self._wide is not None and self._wide.n_groups >= min_shared:
            pairs = _merge_max_counts(
                pairs, self._wide.pairs(min_shared, min_share, self.member_counts)
            )
        return self.with_member_counts(pairs).filter(
            n_shared / F.greatest("n_member", "n_partner") >= min_share
        )

    def top_partners(self, k: int, excluded: DataFrame | None = None) -> DataFrame:
        """Return each member's top `k` partners by shared group count, breaking ties by ascending partner.

        The output columns are `member`, `partner`, `n_shared` and `position`. `excluded` contains
        (`member`, `partner`) pairs to remove before ranking.
        """

        def select_top_k(pairs: DataFrame) -> DataFrame:
            eligible = (
                pairs
                if excluded is None
                else pairs.join(excluded, ["member", "partner"], "left_anti")
            )
            return top_per_group(
                eligible, ["member"], [F.desc("n_shared"), "partner"], k
            )

        narrow_top_k = select_top_k(
            symmetrize_pairs(
                self._narrow_pairs(k if excluded is None else None), "member", "partner"
            )
        )
        if self._wide is None:
            return narrow_top_k
        # A pair can be undercounted here only if k other pairs already outrank its full count.
        return select_top_k(
            _merge_max_counts(
                narrow_top_k.drop("position"), self._wide.leading_partners(k, excluded)
            )
        )

    def _narrow_pairs(self, k: int | None = None) -> DataFrame:
        """Return pairs that share a narrow group, counting both their narrow and wide shared groups.

        If `k` is given, pairs outside the top `k` of both sides may be pruned.
        """
        pair_counts = self._count_narrow(k)
        return pair_counts if self._wide is None else self._wide.add_shared(pair_counts)

    def _count_narrow(self, k: int | None) -> DataFrame:
        def count_group_pairs(groups: DataFrame) -> DataFrame:
            return count_pairs(
                repartition_if_small(groups.filter("size(members) > 1")), "members"
            )

        if k is None:
            return count_group_pairs(self._narrow)
        popular_members = self.member_counts.filter(
            F.col("n_member") > RARE_GROUPS
        ).orderBy(F.desc("n_member"), "member")
        popular_ids = [row.member for row in popular_members.take(MAX_POPULAR)]
        groups = self._narrow.withColumn(
            "popular", F.filter("members", lambda member: member.isin(popular_ids))
        )
        rare_pairs = _count_pairs_locally(groups.filter("size(members) > 1"), k)
        if self._wide is None:
            # With no wide groups to add to its count, a pair seen once is outranked by its group's first k members.
            rare_pairs = rare_pairs.filter("n_shared > 1 OR n_trailing = 0")
        return count_group_pairs(groups.selectExpr("popular AS members")).unionByName(
            rare_pairs.drop("n_trailing")
        )


class _WideGroups:
    """Distinct rows of the wide groups, numbered from 1 by ascending size. `n_shared` counts wide groups only."""

    def __init__(self, rows: DataFrame, n_groups: int) -> None:
        self.n_groups = n_groups
        self.members, self._n_members = materialize_with_count(
            rows.groupBy("member")
            .agg(
                F.sort_array(F.collect_list(F.col("number").cast("int"))).alias(
                    "groups"
                ),
                F.bit_or(F.expr("shiftleft(1L, int(number % 64))")).alias("mask"),
                F.sum(F.when(F.col("number") < n_groups, F.col("count"))).alias(
                    "company"
                ),
            )
            .withColumn("class", F.unhex(F.sha2(F.to_json("groups"), 256)))
            .withColumn("in_largest", F.array_contains("groups", n_groups))
        )

    def add_shared(self, pairs: DataFrame) -> DataFrame:
        """Increment each pair's `n_shared` by the number of wide groups containing both sides."""
        memberships = self.members.select("member", F.struct("mask", "groups"))
        n_wide = F.coalesce(
            self._n_common("ours.mask", "ours.groups", "theirs.mask", "theirs.groups"),
            F.lit(0),
        )
        return _join_both_sides(pairs, memberships, "ours", "theirs").select(
            "member", "partner", (F.col("n_shared") + n_wide).alias("n_shared")
        )

    def pairs(
        self, min_shared: int, min_share: float, member_counts: DataFrame
    ) -> DataFrame:
        """Return pairs that meet both thresholds on wide groups alone."""
        members = materialize(self.members.join(member_counts, "member"))
        min_overlap = F.greatest(
            F.floor(F.min("n_member") * min_share), F.lit(min_shared)
        )
        classes = materialize(
            _aggregate_classes(members, at_least=min_overlap).filter(
                "size(groups) >= at_least"
            )
        )
        overlaps = materialize(self._overlaps(classes, self._listings(classes)))
        eligible = materialize(
            many_to_many_join(
                overlaps, members.select("class", "member", "n_member"), ["class"]
            )
            .filter(F.col("n_shared") / F.col("n_member") >= min_share)
            .select("class", "other", "member", "n_shared")
        )
        partners = eligible.drop("n_shared").toDF("other", "class", "partner")
        return (
            many_to_many_join(eligible, partners, ["class", "other"])
            .filter("member < partner")
            .drop("class", "other")
        )

    def leading_partners(self, k: int, excluded: DataFrame | None) -> DataFrame:
        """Return the candidate pairs that could rank in the top `k` without sharing a narrow group.

        All members of the largest group share one partner ranking, as do all members of a class. A member
        needs the first k entries of each ranking, plus one for itself and one per excluded partner. Any later
        entry is outranked by k eligible partners, whose counts can only increase with other groups.
        """
        member_limits = self.members.withColumn("need", F.lit(k + 1))
        depth = k + 1
        if excluded is not None:
            member_limits = member_limits.join(
                excluded.groupBy("member").count(), "member", "left"
            )
            member_limits, metrics = materialize_with_metrics(
                member_limits.withColumn(
                    "need", F.expr("need + coalesce(count, 0)")
                ).drop("count"),
                depth=F.max("need"),
            )
            depth = metrics["depth"]
        positions = member_limits.select(
            "member",
            "class",
            "in_largest",
            F.explode(F.expr("sequence(1, need)")).alias("position"),
        )
        largest_group = self.members.filter("in_largest").selectExpr(
            "in_largest", "member AS partner", "1L AS n_shared"
        )
        rankings = {
            "in_largest": top_per_group(
                largest_group, ["in_largest"], ["partner"], depth
            )
        }
        if self.n_groups > 1:
            rankings["class"] = self._class_rankings(
                materialize(_aggregate_classes(member_limits, need=F.max("need"))),
                depth,
            )
        candidates = [
            lookup_join(positions, materialize(ranking), [key, "position"])
            for key, ranking in rankings.items()
        ]
        return (
            reduce(DataFrame.unionByName, candidates)
            .filter("member != partner")
            .select("member", "partner", "n_shared")
        )

    def _class_rankings(self, classes: DataFrame, depth: int) -> DataFrame:
        """Return each class's top `need` partners, ranked by `position`.

        These partners all belong to its top `need` classes. A first pass over a sample of classes
        gives a lower bound on the overlap required to rank among them.
        """

        def select_top_classes(overlaps: DataFrame) -> DataFrame:
            return top_per_group(
                overlaps, ["class"], [F.desc("n_shared"), "other_first"], depth
            )

        inverted_index = self._listings(classes)
        sampled_index = top_per_group(
            inverted_index,
            ["group"],
            [F.size("other_groups").desc(), "other_first"],
            SCOUTED_CLASSES,
        )
        sampled_overlaps = self._overlaps(
            classes.withColumn("at_least", F.lit(1)), materialize(sampled_index), "need"
        )
        cutoff_rows = select_top_classes(sampled_overlaps).filter("position = need")
        thresholds = cutoff_rows.selectExpr(
            "class", "n_shared AS at_least", "other_first AS bar"
        )
        bounded_classes = materialize(
            classes.join(thresholds, "class", "left").fillna(1, ["at_least"])
        )
        top_classes = materialize(
            select_top_classes(
                self._overlaps(bounded_classes, inverted_index, "need")
            ).filter("position <= need")
        )

        partners = self.members.selectExpr("class AS other", "member AS partner")
        ranked_members = materialize(
            top_per_group(partners, ["other"], ["partner"], depth)
        )
        positions = top_classes.withColumn(
            "position", F.explode(F.expr("sequence(1, least(need, other_size))"))
        )
        candidates = lookup_join(
            positions, ranked_members, ["other", "position"]
        ).select("class", "n_shared", "partner")
        return top_per_group(
            candidates, ["class"], [F.desc("n_shared"), "partner"], depth
        )

    def _listings(self, classes: DataFrame) -> DataFrame:
        """Build an inverted index from `group` to class (`other`).

        Each class is indexed under `EVERYONE`, and under either `UBIQUITOUS` or each of its
        groups except the largest wide group.
        """
        group_keys = F.when(
            F.size("groups") <= MANY_GROUPS, F.array_remove("groups", self.n_groups)
        )
        index_key = F.explode(
            F.array_append(group_keys.otherwise(F.array(F.lit(UBIQUITOUS))), EVERYONE)
        ).alias("group")
        inverted_index = classes.select(
            "class", "first", "size", "mask", "groups", index_key
        )
        return inverted_index.toDF(
            "other", "other_first", "other_size", "other_mask", "other_groups", "group"
        )

    def _overlaps(
        self, classes: DataFrame, inverted_index: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Join each `class` to every indexed `other`, including itself, that shares `at_least` groups with it.

        If the class has a tie-break cutoff (`bar`), candidates whose first member sorts after it must share one
        more group. Classes that share only the largest group may be omitted.
        """
        prefix = F.array_remove(
            F.expr("slice(groups, 1, size(groups) - at_least + 1)"), self.n_groups
        )
        estimated_candidates = F.col("company") / F.size("groups") * F.size(prefix)
        full_scan_keys = F.when(
            (estimated_candidates > self._n_members) | (F.size("groups") > MANY_GROUPS),
            F.array(F.lit(EVERYONE)),
        )
        probe_key = F.explode(
            full_scan_keys.otherwise(F.array_append(prefix, UBIQUITOUS))
        )
        min_overlap = F.expr(
            "at_least + if(other_first > bar, 1, 0)"
            if "bar" in classes.columns
            else "at_least"
        )
        max_overlap = F.expr(
            "bit_count(mask & other_mask) + size(groups) - bit_count(mask)"
        )
        first_common = F.get(F.array_intersect("groups", "other_groups"), 0)
        is_first_match = F.col("group").isin(EVERYONE, UBIQUITOUS) | (
            F.col("group") == first_common
        )
        n_shared = self._n_common("mask", "groups", "other_mask", "other_groups").cast(
            "long"
        )
        return (
            many_to_many_join(
                repartition_if_small(classes).withColumn("group", probe_key),
                inverted_index,
                ["group"],
            )
            .filter(
                (max_overlap >= min_overlap)
                & (n_shared >= min_overlap)
                & is_first_match
            )
            .select(
                "class",
                *extra_columns,
                "other",
                "other_first",
                "other_size",
                n_shared.alias("n_shared"),
            )
        )

    def _n_common(
        self, mask: str, groups: str, other_mask: str, other_groups: str
    ) -> Column:
        """Count shared wide groups. With at most 64 groups the bitmasks are exact, so the arrays are not read."""
        if self.n_groups <= 64:
            return F.bit_count(F.col(mask).bitwiseAND(F.col(other_mask)))
        return F.array_size(F.array_intersect(groups, other_groups))


def _aggregate_classes(members: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate members by class, returning its smallest member (`first`), its `size` and the given measures."""
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    by_class = members.groupBy("class", "groups", "mask", "company")
    return by_class.agg(
        F.min("member").alias("first"), F.count("*").alias("size"), *agg_exprs
    )


def _join_both_sides(
    pairs: DataFrame, values: DataFrame, member_alias: str, partner_alias: str
) -> DataFrame:
    """Left-join a materialized (member, value) lookup table to both sides of each pair."""
    if not fits_broadcast(values):
        # Materialize first, because detecting hot keys scans the pairs again.
        pairs = materialize(pairs)
    with_member_value = lookup_join(
        pairs, values.toDF("member", member_alias), ["member"], "left"
    )
    return lookup_join(
        with_member_value,
        values.toDF("partner", partner_alias),
        ["partner"],
        "left",
        ["member"],
    )


def count_pairs(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, as `n_shared`, the arrays in `column` in which each `member` precedes each `partner`.

    The caller must ensure that the arrays are sorted in ascending order and bounded in length.
    """
    following_members = F.slice(column, F.col("index") + 2, F.size(column))
    return (
        df.select(*by, column, F.posexplode(column).alias("index", "member"))
        .select(*by, "member", F.explode(following_members).alias("partner"))
        .groupBy(*by, "member", "partner")
        .agg(F.count("*").alias("n_shared"))
    )


def _count_pairs_locally(groups: DataFrame, k: int) -> DataFrame:
    """Count pairs of a rare `member` and a larger or popular `partner` without shuffling the pairs.

    `groups` has the ascending `members` array and its `popular` subset. Each group is sent once to every
    partition that one of its rare members hashes to. `n_shared` counts a pair's groups, and `n_trailing`
    counts those in which neither side is among the first `k` members.
    """
    # Each task holds both partial and final aggregates, so use twice the number of shuffle partitions.
    n_partitions = 2 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_partition_id(member: Column) -> Column:
        return F.pmod(F.hash(member), F.lit(n_partitions))

    rare_suffix = F.slice(
        "rare", F.array_position("homes", F.col("home")), F.size("rare")
    )
    following_members = F.slice("rare", F.col("index") + 2, F.size("rare"))
    return (
        groups.withColumn("rare", F.array_except("members", "popular"))
        .withColumn("homes", F.transform("rare", get_partition_id))
        .withColumn("home", F.explode(F.array_distinct("homes")))
        .select(
            "home",
            F.get("members", k - 1).alias("kth"),
            rare_suffix.alias("rare"),
            "popular",
        )
        .repartitionById(n_partitions, "home")
        .select("*", F.posexplode("rare").alias("index", "member"))
        .filter(get_partition_id(F.col("member")) == F.col("home"))
        .withColumn("partner", F.explode(F.concat(following_members, "popular")))
        .groupBy("home", "member", "partner")
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("count_if(least(member, partner) > kth) AS n_trailing"),
        )
        .drop("home")
    )


def symmetrize_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Emit each row twice in a single pass: once unchanged and once with columns `one` and `other` swapped."""
    both_directions = F.array(
        F.struct(one, other), F.struct(F.col(other).alias(one), F.col(one).alias(other))
    )
    return pairs.select(
        F.inline(both_directions),
        *(name for name in pairs.columns if name not in (one, other)),
    )


def _merge_max_counts(pairs: DataFrame, other_pairs: DataFrame) -> DataFrame:
    return (
        pairs.unionByName(other_pairs)
        .groupBy("member", "partner")
        .agg(F.max("n_shared").alias("n_shared"))
    )
