"""Customers whose emails are nearly equal.

Comparing every email with every other would be quadratic. Emails meet only if they
share a key, and keys are chosen so that no pair within two edits is missed:

* two texts within two edits become equal after at most two characters are deleted
  from each. All texts that such deletions leave are the keys of domains and of short
  names before the ``@``, but a whole email would have hundreds;
* in a longer name, either its first part has one edit at most, which takes one deletion
  to make equal, or both edits lie there and its end and the domain are unchanged;
* emails with different domains meet only if their domains are close, or if one domain
  ends in the other, so that moving the ``@`` may turn one email into the other;
* of very long emails, two edits leave one of three parts of the shorter text unchanged,
  moved by two places at most, so parts are the keys there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.accounts import held_emails
from storeledger.operators.runtime import stored

MOST_EDITS = 2
# Emails up to this length meet by name and domain, longer ones by parts.
DELETION_LENGTH = 64
# Names up to this length are short: their keys leave out any two characters.
SHORT_NAME = 9


def _deletion_keys(text: Column) -> Column:
    """Hashes of the text without any zero, one or two of its characters."""
    n = F.length(text)

    def without(i: Column, j: Column) -> Column:
        head, middle = F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1)
        return F.xxhash64(F.concat(head, middle, F.substring(text, j + 1, n)))

    # Places n + 1 and n + 2 lie behind the text: deleting there changes nothing.
    pairs = F.transform(
        F.sequence(F.lit(1), n + 1), lambda i: F.transform(F.sequence(i + 1, n + 2), lambda j: without(i, j))
    )
    return F.array_distinct(F.flatten(pairs))


def _less_one(text: Column) -> Column:
    """Hashes of the text and of the text without any one of its characters."""
    n = F.length(text)
    return F.transform(
        F.sequence(F.lit(1), n + 1),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))),
    )


def _name_keys(name: Column) -> Column:
    """Keys of which two names within two edits share one.

    Both names of a pair are cut where the length of the shorter one says, so a name has
    the keys of its own length and of up to two characters less.
    """
    n = F.length(name)
    keys = [F.when(n <= SHORT_NAME + MOST_EDITS, _deletion_keys(name))]
    for less in range(MOST_EDITS + 1):
        length = n - less
        end = F.floor(length / 3).cast("int")
        # Steps of three, so that names of nearly the same length are mostly cut at the same place.
        start = (F.floor((length - end) / 3) * 3).cast("int")
        first = _less_one(F.substring(name, F.lit(1), start))
        last = F.array(F.xxhash64(F.lit("end"), F.substring(name, n - end + 1, end)))
        keys.append(F.when(length > SHORT_NAME, F.concat(first, last)))
    return F.array_distinct(F.flatten(F.array_compact(F.array(*keys))))


def _at_signs(emails: DataFrame) -> DataFrame:
    """Each ``text`` with its ``name`` and ``domain``, for every ``@`` in it."""
    parts = F.split("text", "@")
    at = emails.select("text", parts.alias("_parts"), F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("_at"))
    return at.select(
        "text",
        F.array_join(F.slice("_parts", 1, F.col("_at")), "@").alias("name"),
        F.array_join(F.slice("_parts", F.col("_at") + 1, F.size("_parts")), "@").alias("domain"),
    )


def _related_domains(emails: DataFrame) -> DataFrame:
    """Pairs ``domain, other_domain`` that differ but may belong to close emails.

    ``moved`` is null for domains within two edits, listed from the rarer to the more
    common one, and else what ``domain`` has before the end that is ``other_domain``.
    """
    domains = stored(emails.groupBy("domain").agg(F.count(F.lit(1)).alias("n")), "domains")
    keyed = stored(domains.select(F.explode(_deletion_keys(F.col("domain"))).alias("key"), "domain", "n"), "domain-keys")
    others = keyed.select("key", F.col("domain").alias("other_domain"), F.col("n").alias("other_n"))
    close = (
        keyed.join(others, "key")
        .where(F.struct("n", "domain") < F.struct("other_n", "other_domain"))
        .where(F.levenshtein("domain", "other_domain", MOST_EDITS) >= 0)
        .select("domain", "other_domain", F.lit(None).cast("string").alias("moved"))
        .distinct()
    )
    n = F.length("domain")
    ends = domains.where(n > 1).select("domain", F.explode(F.sequence(F.lit(2), n)).alias("_from"))
    ends = ends.select(
        "domain",
        F.substring("domain", F.col("_from"), n).alias("other_domain"),
        F.substring("domain", F.lit(1), F.col("_from") - 1).alias("moved"),
    )
    known = domains.select(F.col("domain").alias("other_domain"))
    return stored(close.unionByName(ends.join(known, "other_domain", "left_semi")), "related-domains")


def _keyed_emails(emails: DataFrame) -> DataFrame:
    """Rows ``key, text``, of which two emails within two edits share a key."""
    emails = _at_signs(emails)
    related = _related_domains(emails)
    within = emails.select("text", "domain", F.explode(_name_keys(F.col("name"))).alias("_key"))

    # Emails of different domains meet at one of the two. Their names then differ by one edit at most.
    met = related.select(F.col("other_domain").alias("domain")).distinct()
    hosts = emails.join(stored(met, "met-domains"), "domain", "left_semi")
    guests = emails.join(related, "domain")
    name, moved = F.col("name"), F.col("moved")
    # With the "@" moved, the characters it passed belong to the name, but for one that it may have replaced.
    longer = F.concat(name, moved)
    passed = F.array(F.xxhash64(longer), F.xxhash64(F.substring(longer, F.lit(1), F.length(longer) - 1)))
    guest_keys = F.when(moved.isNull(), _less_one(name)).otherwise(passed)
    across = hosts.select("text", "domain", F.explode(_less_one(name)).alias("_key")).unionByName(
        guests.select("text", F.col("other_domain").alias("domain"), F.explode(guest_keys).alias("_key"))
    )
    keyed = within.select(F.xxhash64("domain", "_key").alias("key"), "text")
    return keyed.unionByName(across.select(F.xxhash64(F.lit("across"), "domain", "_key").alias("key"), "text"))


def _part_key(text: Column, length: Column, part: int, shift: int) -> Column:
    """Hash of one third, by the places of a text of ``length`` characters, moved by ``shift``."""
    size = F.floor(length / 3).cast("int")
    width = size if part < 2 else length - size * 2
    start = size * part + 1 + shift
    return F.when(start >= 1, F.xxhash64(F.lit(part), length, F.substring(text, start, width)))


def _close_pairs(emails: DataFrame) -> DataFrame:
    """Pairs ``text, other_text, edits`` of different ``text`` values within two edits."""
    edits = F.levenshtein("text", "other_text", MOST_EDITS)
    # An email has some twenty keys, so few emails are work for many tasks.
    tasks = int(emails.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = emails.where(F.length("text") <= DELETION_LENGTH).repartition(tasks, "text")
    keyed = stored(_keyed_emails(short), "email-keys")
    by_key = keyed.join(keyed.withColumnRenamed("text", "other_text"), "key").where("text < other_text")
    by_key = by_key.withColumn("edits", edits).where("edits >= 0")

    # Lengths of a pair differ by two at most, so a pair with one long text lies here as a whole.
    long_texts = emails.where(F.length("text") > DELETION_LENGTH - MOST_EDITS)
    n = F.length("text")
    own = F.array(*[_part_key(F.col("text"), n, part, 0) for part in range(3)])
    parts = long_texts.select(F.explode(own).alias("key"), "text")
    moved = [
        _part_key(F.col("text"), n - shorter, part, shift)
        for shorter in range(MOST_EDITS + 1)
        for part in range(3)
        for shift in range(-MOST_EDITS, MOST_EDITS + 1)
    ]
    moved = F.array_distinct(F.array(*moved))
    probes = long_texts.select(F.explode(moved).alias("key"), F.col("text").alias("other_text"))
    by_part = parts.join(probes, "key").where("text != other_text")

    smaller, larger = F.least("text", "other_text"), F.greatest("text", "other_text")
    by_part = by_part.select(smaller.alias("text"), larger.alias("other_text")).withColumn("edits", edits)
    return by_key.select("text", "other_text", "edits").unionByName(by_part.where("edits >= 0")).distinct()


def similar_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customer ids with emails within two edits, and the fewest edits between them.

    Case and outer spaces don't count. Customers who hold the same email as stored are
    left out: they are known to belong together. So are emails without an email's shape.
    """
    held = stored(held_emails(customers).withColumn("text", F.lower(F.trim("email"))), "emails")
    spellings = held.select("text", "email").distinct()
    close = _close_pairs(spellings.select("text").distinct())
    both_ways = close.union(close.select("other_text", "text", "edits"))

    # Spellings of one text are paired before their holders are, so holders of one spelling never meet.
    others = spellings.select(F.col("text").alias("other_text"), F.col("email").alias("other_email"))
    respelled = spellings.join(others, F.col("text") == F.col("other_text")).where("email != other_email")
    spelled = (
        both_ways.join(spellings, "text").join(others, "other_text").select("email", "other_email", "edits")
    ).unionByName(respelled.select("email", "other_email", F.lit(0).alias("edits")))

    holders = held.select("customer_id", "email")
    other_holders = holders.toDF("other_customer_id", "other_email")
    pairs = (
        spelled.join(holders, "email")
        .join(other_holders, "other_email")
        .where("customer_id < other_customer_id")
        .groupBy("customer_id", "other_customer_id")
        .agg(F.min("edits").alias("edits"))
    )
    same_email = (
        pairs.select("customer_id", "other_customer_id")
        .join(holders, "customer_id")
        .join(other_holders, "other_customer_id")
        .where("email = other_email")
        .select("customer_id", "other_customer_id")
    )
    return pairs.join(same_email, ["customer_id", "other_customer_id"], "left_anti")
