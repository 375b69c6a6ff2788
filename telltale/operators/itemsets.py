"""Operators on itemset tables, where each itemset is a sorted array of distinct ``members``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, size

from telltale.functions.bits import filter_by_mask
from telltale.functions.sets import to_itemset, add_member
from telltale.operators.vocabulary import Vocabulary

MAX_SUBSET_MEMBERS = 13


def as_itemsets(raw_sets: DataFrame) -> DataFrame:
    """Normalize user-supplied ``members`` into sorted itemsets without nulls, blanks or duplicates."""
    return raw_sets.withColumn("members", to_itemset("members"))


def extend_candidates(sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Generate the distinct single-feature extensions of ``sets``, each with its parent count ``n_parents``."""
    extensions = vocabulary.extensions_of(sets.select("members").distinct())
    return extensions.groupBy(add_member("members", "item").alias("members")).agg(
        expr("int(count(*)) AS n_parents")
    )


def proper_subsets(
    sets: DataFrame, max_members: int = MAX_SUBSET_MEMBERS
) -> tuple[DataFrame, DataFrame]:
    """Return one row per itemset and non-empty proper ``subset``, and the itemsets that exceed ``max_members``."""
    masks = expr("explode(sequence(1L, shiftleft(1L, size(members)) - 2))")
    subsets = (
        sets.where(size("members").between(2, max_members))
        .withColumn("subset", masks)
        .withColumn("subset", filter_by_mask("members", ["subset"]))
    )
    return subsets, sets.where(size("members") > max_members)


def find_first_supersets(sets: DataFrame, key: str, supersets: DataFrame) -> DataFrame:
    """Find the lowest superset ``set_id`` for each itemset identified by ``key``.

    Each itemset is joined only to candidates containing its rarest member. Itemsets with no superset are dropped.
    """
    # The empty string is never a valid member, so it serves as a sentinel join key that lets empty itemsets match.
    exploded_members = expr("explode(array_append(members, '')) AS member")
    postings = supersets.select(
        "set_id", col("members").alias("superset"), exploded_members
    )
    member_counts = postings.groupBy("member").agg(count("*").alias("n_supersets"))
    rarest_members = (
        sets.select(key, "members", exploded_members)
        .join(member_counts, "member")
        .groupBy(key, "members")
        .agg(min_by("member", "n_supersets").alias("member"))
    )
    return (
        rarest_members.join(postings, "member")
        .where("size(array_except(members, superset)) = 0")
        .groupBy(key, "members")
        .agg(F.min("set_id").alias("set_id"))
    )
