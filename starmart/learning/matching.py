"""Build a unified customer dimension by linking shop users to sales database accounts.

The sources have no common id, so record linkage uses match keys: each rule hashes a few attributes
in a way that tolerates one kind of mismatch. Accounts are aggregated to one row per key before the
join, which avoids pairwise comparisons no matter how many records share a name or city.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_name, deletion_variants
from starmart.operators.joins import lookup_join
from starmart.operators.snapshots import get_latest_records
from starmart.storage.lake import SNAPSHOT_DATE
from starmart.storage.scratch import materialize

UNKNOWN_BIRTH_YEAR = 1900


@dataclass(frozen=True)
class MatchRule:
    """A linkage rule with exact-match attributes (``equal``) and at most one relaxed attribute.

    The relaxed attribute may differ by one character (``misspelt``), be null on at least one side
    (``unknown``), or have a different value (``changed``). If it is null for the user or has
    changed, all accounts sharing the key must agree on it, so that they identify a single person.
    """

    name: str
    score: float
    equal: tuple[str, ...]
    misspelt: str | None = None
    unknown: str | None = None
    changed: str | None = None


# In priority order, highest first. The score ranks the rules; it is not a probability.
MATCH_RULES = (
    MatchRule("exact", 1.0, ("first", "last", "born", "city")),
    MatchRule("same_state", 0.95, ("first", "last", "born", "state")),
    MatchRule("last_name_misspelt", 0.9, ("first", "born", "city"), misspelt="last"),
    MatchRule("first_name_misspelt", 0.9, ("last", "born", "city"), misspelt="first"),
    MatchRule("age_unknown", 0.85, ("first", "last", "city"), unknown="born"),
    MatchRule("city_unknown", 0.8, ("first", "last", "born"), unknown="city"),
    MatchRule("first_name_unknown", 0.75, ("last", "born", "city"), unknown="first"),
    MatchRule("last_name_unknown", 0.7, ("first", "born", "city"), unknown="last"),
    MatchRule("moved", 0.6, ("first", "last", "born"), changed="city"),
)


def _user_profiles(user_history: DataFrame) -> DataFrame:
    """Return each user's distinct historical profiles, with both possible birth years per age."""
    max_birth_year = F.year(SNAPSHOT_DATE) - F.col("age")
    birth_year = F.explode(F.array(max_birth_year, max_birth_year - 1))
    valid_users = user_history.dropna(subset="user_id")
    return _normalize_profiles(
        valid_users.select(
            "user_id", "first_name", "last_name", "city", "state", birth_year
        )
    )


def _account_profiles(customers: DataFrame) -> DataFrame:
    text_columns = (
        "cust_first_name",
        "cust_last_name",
        "cust_city",
        "cust_state_province",
    )
    return _normalize_profiles(
        customers.select("cust_id", *text_columns, _birth_year())
    )


def _birth_year() -> Column:
    return F.nullif("cust_year_of_birth", F.lit(UNKNOWN_BIRTH_YEAR))


def _normalize_profiles(profiles: DataFrame) -> DataFrame:
    text_columns = ("first", "last", "city", "state")
    renamed = profiles.toDF("id", *text_columns, "born").withColumn(
        "born", F.col("born").cast("long")
    )
    return materialize(
        renamed.withColumns(
            {name: normalize_name(name) for name in text_columns}
        ).distinct()
    )


def _match_keys(profiles: DataFrame, min_fuzzy_length: int) -> DataFrame:
    """Generate match keys for each profile and applicable rule.

    ``open`` holds the hash of the rule's ``unknown`` or ``changed`` attribute. ``lacks`` is true
    unless the rule has an ``unknown`` attribute that is non-null in the profile.
    """

    def build_rule_keys(rule_index: int, rule: MatchRule) -> Column:
        hashes = F.array(F.xxhash64(*rule.equal))
        is_applicable = reduce(and_, map(F.isnotnull, rule.equal))
        if rule.misspelt:
            hashes = deletion_variants(
                F.col(rule.misspelt), partial(F.xxhash64, *rule.equal)
            )
            is_applicable &= F.length(rule.misspelt) >= min_fuzzy_length
        is_missing = F.isnull(rule.unknown) if rule.unknown else F.lit(True)
        relaxed_hash = F.lit(None).cast("long")
        if attribute := rule.unknown or rule.changed:
            relaxed_hash = F.when(
                F.isnotnull(attribute) | bool(rule.changed), F.xxhash64(attribute)
            )
        fields = {
            "rule": F.lit(rule_index),
            "lacks": is_missing,
            "open": relaxed_hash,
            "keys": hashes,
        }
        return F.when(
            is_applicable,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    keys_by_rule = profiles.select(
        "id",
        F.inline(F.array(*(build_rule_keys(*rule) for rule in enumerate(MATCH_RULES)))),
    )
    return keys_by_rule.withColumn("key", F.explode("keys")).drop("keys")


def link_users(
    user_history: DataFrame, customers: DataFrame, min_fuzzy_length: int = 4
) -> DataFrame:
    """Link each ``user_id`` to at most one ``cust_id``, with its ``match_rule`` and score.

    The highest-priority matching rule is used, with ties broken by lowest ``cust_id``. Multiple
    users may link to one account because of duplicate registrations. Fuzzy matching applies only to
    names of at least ``min_fuzzy_length`` characters, since shorter names are too similar.
    """
    account_keys = _match_keys(_account_profiles(customers), min_fuzzy_length).groupBy(
        "rule", "key"
    )
    account_keys = account_keys.agg(
        F.min("id").alias("any_account"),
        F.min(F.when(F.col("lacks"), F.col("id"))).alias("lacking_account"),
        F.min("open").eqNullSafe(F.max("open")).alias("is_one_person"),
    )
    unambiguous_id = F.when(F.col("is_one_person"), F.col("any_account"))
    account_id = F.when(F.col("lacks"), unambiguous_id).otherwise(
        F.col("lacking_account")
    )
    user_keys = _match_keys(_user_profiles(user_history), min_fuzzy_length)
    # Prevent a broadcast join: Spark's size estimates miss the dozens of keys exploded per profile.
    candidates = (
        lookup_join(user_keys, account_keys.hint("merge"), ["rule", "key"], "inner")
        .select(F.col("id").alias("user_id"), "rule", account_id.alias("cust_id"))
        .dropna()
    )
    best_matches = candidates.groupBy("user_id").agg(
        F.min(F.struct("rule", "cust_id")).alias("best")
    )
    rule_index = F.col("best.rule")
    return best_matches.select(
        "user_id",
        "best.cust_id",
        F.lit([rule.name for rule in MATCH_RULES])[rule_index].alias("match_rule"),
        F.lit([rule.score for rule in MATCH_RULES])[rule_index].alias("match_score"),
    )


class UnifiedCustomers(NamedTuple):
    """The unified customer dimension and its bridge table.

    ``people`` has one row per ``person_key``; ``bridge`` maps each ``user_id`` to that key.
    """

    people: DataFrame
    bridge: DataFrame


def unify_customers(user_history: DataFrame, customers: DataFrame) -> UnifiedCustomers:
    """Build one golden record per account and its linked users, plus one per unmatched user.

    Each record has a ``shop_users`` count and the best-matching user, with ties broken by lowest
    ``user_id``. The account takes precedence for names and birth year. The shop takes precedence
    for city and state because it tracks address changes.
    """
    person_key = F.coalesce(
        F.concat(F.lit("sales-"), "cust_id"), F.concat(F.lit("shop-"), "user_id")
    )
    latest_users = get_latest_records(user_history, "user_id")
    linked_users = latest_users.join(
        link_users(user_history, customers), "user_id", "left"
    )
    linked_users = materialize(linked_users.withColumn("person_key", person_key))

    attribute_columns = linked_users.drop("person_key", "cust_id", "user_id").columns
    best_user = F.min(
        F.struct((-F.col("match_score")).alias("order"), "user_id", *attribute_columns)
    )
    shop_records = linked_users.groupBy("person_key").agg(
        best_user.alias("best"), F.count("*").alias("shop_users")
    )
    sales_records = customers.withColumn(
        "person_key", F.concat(F.lit("sales-"), "cust_id")
    )
    joined = shop_records.select("*", "best.*").join(
        sales_records, "person_key", "full"
    )

    def coalesce_non_empty(*columns: str) -> Column:
        return F.coalesce(*(F.nullif(column, F.lit("")) for column in columns))

    source_system = F.when(F.isnull("cust_id"), "shop").when(
        F.isnull("user_id"), "sales"
    )
    people = joined.select(
        "person_key",
        "user_id",
        "cust_id",
        source_system.otherwise("both").alias("known_to"),
        F.zeroifnull("shop_users").alias("shop_users"),
        "match_rule",
        "match_score",
        coalesce_non_empty("cust_first_name", "first_name").alias("first_name"),
        coalesce_non_empty("cust_last_name", "last_name").alias("last_name"),
        F.coalesce(_birth_year(), F.year(SNAPSHOT_DATE) - F.col("age")).alias(
            "birth_year"
        ),
        coalesce_non_empty("city", "cust_city").alias("city"),
        coalesce_non_empty("state", "cust_state_province").alias("state"),
    )
    bridge = linked_users.select(
        "user_id", "person_key", "cust_id", "match_rule", "match_score"
    )
    return UnifiedCustomers(people, bridge)
