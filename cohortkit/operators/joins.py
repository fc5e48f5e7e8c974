"""Joins of persons to addresses, from two inputs or from one mixed input.

Join keys are compared as exact text. The joins are plain DataFrame equi-joins: Catalyst
broadcasts the address side when its measured size allows and otherwise sort-merges, and
adaptive execution splits a key that holds a large share of the person lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import field, n_tokens, tokens


def route_by_arity(lines: DataFrame, line: str = "line") -> DataFrame:
    """Tag lines of a mixed input by field count.

    Two fields make an address (``kind='A'``, key field 1, ``f0`` the place); three or more a
    person (``kind='P'``, key field 3, ``f0, f1`` id and name). Fewer than two fields give no
    row. Other columns of ``lines`` are kept.
    """
    n = n_tokens(line)
    fields = tokens(line)
    is_address = n == 2
    keep = [c for c in lines.columns if c != line]
    return lines.filter(n >= 2).select(
        *keep,
        F.when(is_address, F.lit("A")).otherwise(F.lit("P")).alias("kind"),
        F.when(is_address, field(fields, 0)).otherwise(field(fields, 2)).alias("key"),
        F.when(is_address, field(fields, 1)).otherwise(field(fields, 0)).alias("f0"),
        F.when(is_address, F.lit(None).cast("string")).otherwise(field(fields, 1)).alias("f1"),
    )


def equi_join(persons: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner join on ``address_id``: every (person, address) pair, m x n per key.

    Output columns: ``address_id, person_id, name, address``.
    """
    return persons.select("person_id", "name", "address_id").join(
        addresses.select("address_id", "address"), "address_id", "inner"
    ).select("address_id", "person_id", "name", "address")


def mixed_sides(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Persons (``person_id, name, address_id``) and addresses (``address_id, address``) of one mixed input.

    A two-field person line counts as an address and a three-field address line as a person
    (see ``route_by_arity``).
    """
    routed = route_by_arity(lines.select(line), line)
    persons = routed.filter(F.col("kind") == "P").select(
        F.col("f0").alias("person_id"), F.col("f1").alias("name"), F.col("key").alias("address_id")
    )
    addresses = routed.filter(F.col("kind") == "A").select(
        F.col("key").alias("address_id"), F.col("f0").alias("address")
    )
    return persons, addresses


def mixed_join(lines: DataFrame, line: str = "line") -> DataFrame:
    """Inner join of the two ``mixed_sides``: ``person_id, name, address_id, address``."""
    persons, addresses = mixed_sides(lines, line)
    return persons.join(addresses, "address_id", "inner").select(
        "person_id", "name", "address_id", "address"
    )
