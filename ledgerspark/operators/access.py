"""Row visibility, segment grants and unit search.

These are report filters, not security: anyone who can read the files can
read every row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.lines import dedupe
from ledgerspark.functions.tree import descendants


def unit_grants(users: DataFrame, units: DataFrame) -> DataFrame:
    """Effective (user, unit) grants: explicit, creator of the unit, or default unit of users with none."""
    explicit = users.select(F.col("id").alias("user_id"),
                            F.explode("operating_unit_ids").alias("operating_unit_id"))
    creators = units.where(F.col("create_uid").isNotNull()).select(
        F.col("create_uid").alias("user_id"), F.col("id").alias("operating_unit_id"))
    defaults = users.where((F.size("operating_unit_ids") == 0) & F.col("default_operating_unit_id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("default_operating_unit_id").alias("operating_unit_id"))
    return explicit.unionByName(creators).unionByName(defaults).where(
        F.col("operating_unit_id").isNotNull()).distinct()


def visible_by_unit(rows: DataFrame, users: DataFrame, user_id: int) -> DataFrame:
    """Rows with no unit or a unit granted to the user (manager flags do not widen this)."""
    granted = users.where(F.col("id") == user_id).select(F.explode("operating_unit_ids").alias("operating_unit_id"))
    tagged = rows.where(F.col("operating_unit_id").isNotNull()).join(granted, "operating_unit_id", "left_semi")
    return rows.where(F.col("operating_unit_id").isNull()).unionByName(tagged)


def visible_lines_by_unit(lines: DataFrame, users: DataFrame, user_id: int) -> DataFrame:
    """Distinct journal lines the user may see, with their unit."""
    return visible_by_unit(dedupe(lines.select("id", "operating_unit_id")), users, user_id)


def visible_segments(users: DataFrame, units: DataFrame, branches: DataFrame, companies: DataFrame) -> DataFrame:
    """Per user, the units and branches they may pick in report filters.

    Units: active units of the user's company or any company below it; unit
    managers get all of them, others their granted ones. Branches: those of
    the user's own company; branch managers get all, others their granted ones.
    """
    tree = descendants(companies).select(F.col("ancestor_id").alias("company_id"),
                                         F.col("descendant_id").alias("_unit_company"))
    u = users.select(F.col("id").alias("user_id"), "company_id", "is_unit_manager", "is_branch_manager",
                     "operating_unit_ids", "branch_ids")
    uu = u.join(tree, "company_id").join(
        units.where(F.col("active")).select(F.col("id").alias("segment_id"), F.col("company_id").alias("_unit_company")),
        "_unit_company")
    uu = uu.where(F.col("is_unit_manager") | F.array_contains("operating_unit_ids", F.col("segment_id")))
    ub = u.join(branches.select(F.col("id").alias("segment_id"), "company_id"), "company_id")
    ub = ub.where(F.col("is_branch_manager") | F.array_contains("branch_ids", F.col("segment_id")))
    return uu.select("user_id", F.lit("unit").alias("kind"), "segment_id").unionByName(
        ub.select("user_id", F.lit("branch").alias("kind"), "segment_id")).distinct()


def visible_orders(orders: DataFrame, users: DataFrame, user_id: int) -> DataFrame:
    """Orders of the user's current branch; branch managers see every order.

    The user's branch and manager flag are scalar subqueries, evaluated once,
    so the orders are filtered in place without a join.
    """
    me = users.where(F.col("id") == user_id)
    manager = F.coalesce(me.select("is_branch_manager").scalar(), F.lit(False))
    return orders.where(manager | (F.col("branch_id") == me.select("branch_id").scalar()))


def visible_analytic_accounts(analytic_accounts: DataFrame, users: DataFrame, user_id: int) -> DataFrame:
    """Analytic accounts of the user's company with no units or sharing a unit with the user.

    ``analytic_accounts``: id, company_id, operating_unit_ids.
    """
    me = users.where(F.col("id") == user_id)
    granted = me.select("operating_unit_ids").scalar()
    open_or_shared = (F.size("operating_unit_ids") == 0) | F.arrays_overlap("operating_unit_ids", granted)
    same_company = F.col("company_id").isNull() | (F.col("company_id") == me.select("company_id").scalar())
    return analytic_accounts.where(same_company & F.coalesce(open_or_shared, F.lit(False)))


def _name_substrings(col: str) -> F.Column:
    """Every substring of a lower-cased string, the empty one included."""
    s = F.lower(F.col(col))
    n = F.length(s)
    subs = F.flatten(F.transform(F.sequence(F.lit(1), n),
                                 lambda i: F.transform(F.sequence(i, n), lambda j: F.substring(s, i, j - i + 1))))
    return F.array_union(F.when(n > 0, subs).otherwise(F.array().cast("array<string>")), F.array(F.lit("")))


def _code_prefixes(col: str) -> F.Column:
    s = F.lower(F.col(col))
    return F.transform(F.sequence(F.lit(0), F.length(s)), lambda k: F.substring(s, 1, k))


def search_units(units: DataFrame, terms: Sequence[str], limit: int = 100) -> DataFrame:
    """Units per search term: lower-cased name contains it or code starts with it.

    Every name substring and code prefix of the (small, fixed) unit table is
    listed once, so matching is an equi-join on the lower-cased term rather
    than a comparison of every term with every unit. Per term the matches are
    ordered by code and id and the first ``limit`` kept, ranked from 1.
    """
    keys = units.select(F.col("id").alias("unit_id"), "code",
                        F.explode(F.array_union(_name_substrings("name"), _code_prefixes("code"))).alias("_key"))
    t = units.sparkSession.createDataFrame([(x,) for x in dict.fromkeys(terms)], "term string").withColumn(
        "_key", F.lower("term"))
    hits = t.join(keys, "_key").select("term", "unit_id", "code").distinct()
    w = Window.partitionBy("term").orderBy("code", "unit_id")
    ranked = hits.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit).select("term", "unit_id", "rank")
