"""People who signed up more than once, found by emails that differ in one typing mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.components import connected_components
from salescope.session import checkpoint_root


def email_links(emails: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the smallest accounts of distinct ``emails`` (``email``, ``account``) that differ in one character, digits aside.

    No two emails are compared. Every email is written once as it is and once without each of its characters other than digits. Two emails that are
    equal without the character at the same place differ in that character alone; an email that equals another one without
    a character lacks just that. Of the first kind, each is linked with the smallest one of its group.

    These texts, many for each email, are moved once and compared where they lie: a join could take them for as small as the emails and send all to every task.
    """
    places = F.sequence(F.lit(1), F.length("email"))
    shorter = emails.where(F.length("email") > 0).select("account", "email", F.explode(places).alias("place")).where(~F.substring("email", F.col("place"), F.lit(1)).rlike("[0-9]"))
    shorter = shorter.select("account", "place", F.concat(F.expr("left(email, place - 1)"), F.expr("substring(email, place + 1)")).alias("rest"))
    texts = shorter.unionByName(emails.select("account", F.lit(0).alias("place"), F.col("email").alias("rest")))
    # Equal texts are few, as few characters can be missing from one. Sorted by place, the whole email comes first.
    texts = texts.withColumn("whole", F.max(F.when(F.col("place") == 0, F.col("account"))).over(Window.partitionBy("rest").orderBy("place")))
    texts = texts.withColumn("smallest", F.min("account").over(Window.partitionBy("rest", "place")))
    found = texts.where("place > 0 AND (whole IS NOT NULL OR smallest != account)")
    return found.select(F.col("account").alias("a"), F.explode(F.array("whole", "smallest")).alias("b")).where("a != b").distinct()


def merge_customer_accounts(customers: DataFrame) -> DataFrame:
    """The person behind every account: ``customer_id``, ``person_id`` (the person's smallest account) and ``accounts``, their number.

    Accounts belong together if their emails, in lower case, are equal or differ by one character inserted, dropped or replaced, directly or
    through other accounts. Emails that differ in a digit don't match, as numbers tell people apart, and a missing email matches nothing.
    """
    checkpoint_root(customers.sparkSession)
    accounts = customers.select("customer_id", F.lower("email").alias("email")).distinct()
    emails = accounts.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("customer_id").alias("account")).checkpoint(eager=True)
    found = connected_components(email_links(emails)).withColumnsRenamed({"node": "account", "component": "person_id"})
    people = accounts.join(emails, "email", "left").join(found, "account", "left")
    people = people.select("customer_id", F.coalesce("person_id", "account", "customer_id").alias("person_id"))
    # An account with several emails belongs to the person of the smallest id.
    people = people.groupBy("customer_id").agg(F.min("person_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select("customer_id", "person_id", "accounts")
