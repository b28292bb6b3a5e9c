"""Customers registered again under another id with a slightly different name.

Two customers match if they share their delivery postal code and their names are at most
``EDITS`` inserted, deleted or replaced characters apart.  Cut into one more piece than there
may be edits, a name has a piece that no edit touches, so the other name holds it too, not
many places away.  Names therefore meet on postal code, length and piece; only those that do
are compared in full, and equal names only once.  Chains of matches form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse, present
from stratum.operators.components import connected_components
from stratum.operators.versions import customer_latest
from stratum.session import shared_dir
from stratum.sources.extracts import read_extract

EDITS = 2


def matching_names(people: DataFrame, edits: int = EDITS) -> DataFrame:
    """(a, b) for every two rows of ``people`` (id, place, name) with the same place and names at most ``edits`` apart.

    Each pair comes once, with a < b.  A null place or name matches nothing.
    """
    people = people.select("id", "place", "name", F.length("name").alias("size")).where("place IS NOT NULL AND name IS NOT NULL")
    pieces = F.expr(f"""transform(sequence(0, {edits}), k -> struct(k AS piece,
        substring(name, size * k div {edits + 1} + 1, size * (k + 1) div {edits + 1} - size * k div {edits + 1}) AS part))""")
    whole = people.select("id", "place", "name", "size", F.inline(pieces))
    # A name looks for the pieces of all names that are as long or up to ``edits`` shorter.  For one of the pieces
    # at least, piece k has k edits before it at most and ``edits`` - k after it, which leaves few places.
    looked = F.expr(f"""array_distinct(flatten(transform(sequence(greatest(size - {edits}, 0), size), s -> flatten(transform(sequence(0, {edits}), k ->
        transform(sequence(greatest(s * k div {edits + 1} + greatest(-k, size - s - {edits} + k), 0), s * k div {edits + 1} + least(k, size - s + {edits} - k)), at -> struct(s AS size, k AS piece,
            substring(name, at + 1, s * (k + 1) div {edits + 1} - s * k div {edits + 1}) AS part)))))))""")
    seekers = people.select(F.col("id").alias("other"), "place", F.col("name").alias("other_name"), F.inline(looked))
    # There are many times more pieces than names: Spark would take them for a table small enough to send to every task.
    met = whole.hint("merge").join(seekers, ["place", "size", "piece", "part"]).where(F.col("id") != F.col("other"))
    near = met.where(F.levenshtein("name", "other_name", edits) >= 0)
    return near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def merge_targets(customers: DataFrame) -> DataFrame:
    """(customer_id, merge_into_id) of every customer that matches another; the smallest id of its group is kept.

    ``customers`` are landing rows; the current version of each customer counts.  Names are
    compared trimmed and in lower case, by Unicode characters.
    """
    shared_dir(customers.sparkSession)
    current = customer_latest(customers, ["CustomerName", "DeliveryPostalCode"])
    people = current.select(parse(F.col("CustomerID"), "bigint").alias("id"), present(F.col("DeliveryPostalCode")).alias("place"),
                            F.lower(F.trim("CustomerName")).alias("name")).where("id IS NOT NULL AND place IS NOT NULL AND name IS NOT NULL").checkpoint()
    named = people.groupBy("place", "name").agg(F.min("id").alias("a"))
    same = people.hint("merge").join(named, ["place", "name"]).where("id <> a").select("a", F.col("id").alias("b"))
    near = matching_names(named.withColumnRenamed("a", "id"))
    return connected_components(near.unionByName(same), "a", "b").select(
        F.col("id").alias("customer_id"), F.col("component").alias("merge_into_id"))


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which customers of the extract to merge into which."""
    return merge_targets(read_extract(spark, source_dir, "sales_customer"))
