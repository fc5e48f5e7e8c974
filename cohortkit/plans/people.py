"""Jobs joining person lines (``person_id name address_id``) to address lines.

Both inputs are split on single spaces after dropping trailing spaces. The two-input join
keeps person lines with exactly three fields and address lines with at least two (address =
field 2). Keys are exact text: ``0100`` is not ``100`` and case counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import n_tokens, tokens
from cohortkit.operators.joins import equi_join, mixed_join, mixed_sides, route_by_arity
from cohortkit.operators.parsing import addresses, persons
from cohortkit.plans.common import job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import LineTables, address_lines, person_lines
from cohortkit.sources.text import write_delimited, write_lines, not_null_text

# DuckDB: kept person lines and usable address lines, parsed as the jobs parse them.
PEOPLE_CTES_SQL = r"""
person_split AS (
    SELECT file, line_no, line, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN rtrim(line, ' ') = '' THEN 0 ELSE len(string_split(rtrim(line, ' '), ' ')) END
               AS n_fields
    FROM person_lines
),
address_split AS (
    SELECT file, line_no, line, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN rtrim(line, ' ') = '' THEN 0 ELSE len(string_split(rtrim(line, ' '), ' ')) END
               AS n_fields
    FROM address_lines
),
persons AS (
    SELECT file, line_no, f[1] AS person_id, f[2] AS name, f[3] AS address_id
    FROM person_split WHERE n_fields = 3
),
addresses AS (
    SELECT file, line_no, f[1] AS address_id, f[2] AS address
    FROM address_split WHERE n_fields >= 2
),
joined AS (
    SELECT a.address_id, p.person_id, p.name, a.address
    FROM persons p JOIN addresses a ON p.address_id = a.address_id
),
mixed_routed AS (
    SELECT n_fields, f FROM person_split UNION ALL SELECT n_fields, f FROM address_split
),
mixed_joined AS (
    SELECT p.f[1] AS person_id, p.f[2] AS name, a.f[1] AS address_id, a.f[2] AS address
    FROM (SELECT * FROM mixed_routed WHERE n_fields >= 3) p
    JOIN (SELECT * FROM mixed_routed WHERE n_fields = 2) a ON p.f[3] = a.f[1]
)"""


def _two_input_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return equi_join(persons(person_lines(spark, data_dir)), addresses(address_lines(spark, data_dir)))


def _mixed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_lines(spark, data_dir).select("line").unionByName(
        address_lines(spark, data_dir).select("line")
    )


def person_address_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every well-formed person line with each place listed for its address key.

    Publishes ``address_id person_id name address`` lines under ``<out>/joined``.
    """
    out = job_dir(spark, out_dir, "person_address_join")
    joined = materialize(_two_input_join(spark, data_dir), "person-address-join")
    write_delimited(joined, f"{out}/joined", ["address_id", "person_id", "name", "address"])
    return joined


PERSON_ADDRESS_JOIN_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT address_id, person_id, name, address FROM joined
"""


def mixed_line_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join persons to addresses found together in one unlabelled input, told apart by arity.

    Lines with fewer than two fields go to ``<out>/set_aside``; the joined rows are published
    as ``person_id name<TAB>address_id address`` lines under ``<out>/joined``.
    """
    out = job_dir(spark, out_dir, "mixed_line_join")
    lines = _mixed_input(spark, data_dir)
    joined = materialize(mixed_join(lines), "mixed-line-join")
    line = F.concat(
        not_null_text("person_id"), F.lit(" "), not_null_text("name"), F.lit("\t"),
        not_null_text("address_id"), F.lit(" "), not_null_text("address"),
    )
    write_lines(joined, f"{out}/joined", line)
    lines.filter(n_tokens("line") < 2).write.mode("errorifexists").text(f"{out}/set_aside")
    return joined


MIXED_LINE_JOIN_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT person_id, name, address_id, address FROM mixed_joined
"""


def join_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and address lines that the joins drop or read differently, with the reason."""

    def check(lines: DataFrame, source: str, want: int) -> DataFrame:
        n = n_tokens("line")
        blank = F.exists(tokens("line"), lambda f: f == "")
        reason = (
            F.when(n == 0, F.lit("empty"))
            .when(n < want, F.lit("short"))
            .when(n > want, F.lit("long"))
            .when(blank, F.lit("blank_field"))
        )
        return lines.select(
            F.lit(source).alias("source"), "file", "line_no", "line",
            n.cast("int").alias("n_fields"), reason.alias("reason"),
        ).filter(F.col("reason").isNotNull())

    return check(person_lines(spark, data_dir), "person", 3).unionByName(
        check(address_lines(spark, data_dir), "address", 2)
    )


JOIN_INPUT_CHECK_SQL = f"""
WITH {PEOPLE_CTES_SQL},
checked AS (
    SELECT 'person' AS source, file, line_no, line, CAST(n_fields AS INTEGER) AS n_fields,
           CASE WHEN n_fields = 0 THEN 'empty' WHEN n_fields < 3 THEN 'short'
                WHEN n_fields > 3 THEN 'long' WHEN list_contains(f, '') THEN 'blank_field' END AS reason
    FROM person_split
    UNION ALL
    SELECT 'address', file, line_no, line, CAST(n_fields AS INTEGER),
           CASE WHEN n_fields = 0 THEN 'empty' WHEN n_fields < 2 THEN 'short'
                WHEN n_fields > 2 THEN 'long' WHEN list_contains(f, '') THEN 'blank_field' END
    FROM address_split
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""


def persons_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address key used by kept persons: persons, address lines and join rows produced."""
    p = persons(person_lines(spark, data_dir)).groupBy("address_id").agg(
        F.count("*").alias("n_persons")
    )
    a = addresses(address_lines(spark, data_dir)).groupBy("address_id").agg(
        F.count("*").alias("n_addresses")
    )
    joined = p.join(a, "address_id", "left").fillna(0, subset=["n_addresses"])
    return joined.select(
        "address_id", "n_persons", "n_addresses",
        (F.col("n_persons") * F.col("n_addresses")).alias("join_rows"),
    )


PERSONS_PER_ADDRESS_SQL = f"""
WITH {PEOPLE_CTES_SQL},
p AS (SELECT address_id, count(*) AS n_persons FROM persons GROUP BY 1),
a AS (SELECT address_id, count(*) AS n_addresses FROM addresses GROUP BY 1)
SELECT p.address_id, n_persons, coalesce(n_addresses, 0) AS n_addresses,
       n_persons * coalesce(n_addresses, 0) AS join_rows
FROM p LEFT JOIN a USING (address_id)
"""


def unmatched_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept person lines whose address key has no address line (lost by the inner join)."""
    p = persons(person_lines(spark, data_dir))
    a = addresses(address_lines(spark, data_dir)).select("address_id")
    return p.join(a, "address_id", "left_anti").select(
        "file", "line_no", "person_id", "name", "address_id"
    )


UNMATCHED_PERSONS_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT file, line_no, person_id, name, address_id FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM addresses a WHERE a.address_id = p.address_id)
"""


def ambiguous_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address keys with two or more address lines, with their distinct places in binary order."""
    a = addresses(address_lines(spark, data_dir))
    per_key = a.groupBy("address_id").agg(
        F.count("*").alias("n_lines"),
        F.countDistinct("address").alias("n_places"),
        F.array_sort(F.collect_set("address")).alias("places"),
    )
    return per_key.filter(F.col("n_lines") >= 2)


AMBIGUOUS_ADDRESS_KEYS_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT address_id, count(*) AS n_lines, count(DISTINCT address) AS n_places,
       list_sort(list(DISTINCT address)) AS places
FROM addresses GROUP BY address_id HAVING count(*) >= 2
"""


def duplicate_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids on two or more kept lines, with how many distinct records they carry."""
    p = persons(person_lines(spark, data_dir))
    per_id = p.groupBy("person_id").agg(
        F.count("*").alias("n_lines"), F.countDistinct("name", "address_id").alias("n_records")
    )
    return per_id.filter(F.col("n_lines") >= 2).withColumn(
        "conflicting", F.col("n_records") > 1
    )


DUPLICATE_PERSON_IDS_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT person_id, count(*) AS n_lines, count(DISTINCT (name, address_id)) AS n_records,
       count(DISTINCT (name, address_id)) > 1 AS conflicting
FROM persons GROUP BY person_id HAVING count(*) >= 2
"""


def join_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row values whose count differs between the two-input and the mixed-input join.

    Equal persons and equal addresses are counted before they meet, so repeated lines do not multiply.
    """
    cols = ["person_id", "name", "address_id", "address"]

    def counted(people: DataFrame, places: DataFrame, n: str) -> DataFrame:
        one = people.groupBy("person_id", "name", "address_id").agg(F.count("*").alias("n_persons"))
        other = places.groupBy("address_id", "address").agg(F.count("*").alias("n_addresses"))
        return one.join(other, "address_id").select(*cols, (F.col("n_persons") * F.col("n_addresses")).alias(n))

    two = counted(persons(person_lines(spark, data_dir)), addresses(address_lines(spark, data_dir)), "n_two_input")
    mixed = counted(*mixed_sides(_mixed_input(spark, data_dir)), "n_mixed")
    both = two.join(mixed, cols, "full_outer").fillna(0, subset=["n_two_input", "n_mixed"])
    return both.filter(F.col("n_two_input") != F.col("n_mixed")).select(
        *cols, "n_two_input", "n_mixed"
    )


JOIN_VARIANT_DIFF_SQL = f"""
WITH {PEOPLE_CTES_SQL},
two AS (SELECT person_id, name, address_id, address, count(*) AS n FROM joined GROUP BY ALL),
mix AS (SELECT person_id, name, address_id, address, count(*) AS n FROM mixed_joined GROUP BY ALL)
SELECT coalesce(two.person_id, mix.person_id) AS person_id, coalesce(two.name, mix.name) AS name,
       coalesce(two.address_id, mix.address_id) AS address_id,
       coalesce(two.address, mix.address) AS address,
       coalesce(two.n, 0) AS n_two_input, coalesce(mix.n, 0) AS n_mixed
FROM two FULL OUTER JOIN mix
  ON two.person_id = mix.person_id AND two.name = mix.name
 AND two.address_id = mix.address_id AND two.address = mix.address
WHERE coalesce(two.n, 0) <> coalesce(mix.n, 0)
"""


def place_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place name: distinct persons joined to it, distinct keys carrying it, join rows."""
    joined = _two_input_join(spark, data_dir)
    return joined.groupBy("address").agg(
        F.countDistinct("person_id").alias("n_persons"),
        F.countDistinct("address_id").alias("n_keys"),
        F.count("*").alias("n_rows"),
    )


PLACE_POPULATION_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT address, count(DISTINCT person_id) AS n_persons, count(DISTINCT address_id) AS n_keys,
       count(*) AS n_rows
FROM joined GROUP BY address
"""


def route_mixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of the combined input with two or more fields, tagged person or address."""
    lines = (
        person_lines(spark, data_dir).withColumn("source", F.lit("person_lines"))
        .unionByName(address_lines(spark, data_dir).withColumn("source", F.lit("address_lines")))
    )
    return route_by_arity(lines).select("source", "file", "line_no", "kind", "key", "f0", "f1")


ROUTE_MIXED_LINES_SQL = f"""
WITH {PEOPLE_CTES_SQL},
lines AS (SELECT 'person_lines' AS source, file, line_no, n_fields, f FROM person_split
          UNION ALL SELECT 'address_lines', file, line_no, n_fields, f FROM address_split)
SELECT source, file, line_no,
       CASE WHEN n_fields = 2 THEN 'A' ELSE 'P' END AS kind,
       CASE WHEN n_fields = 2 THEN f[1] ELSE f[3] END AS key,
       CASE WHEN n_fields = 2 THEN f[2] ELSE f[1] END AS f0,
       CASE WHEN n_fields = 2 THEN NULL ELSE f[2] END AS f1
FROM lines WHERE n_fields >= 2
"""


def sort_join_by_key_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-input join ordered by address key in binary (UTF-8 byte) order.

    The remaining columns break ties so that a heavy key can be range-split across tasks.
    """
    return _two_input_join(spark, data_dir).orderBy("address_id", "person_id", "name", "address")


SORT_JOIN_BY_KEY_TEXT_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT address_id, person_id, name, address FROM joined
ORDER BY address_id, person_id, name, address
"""


def _one_left_out(key: str) -> Column:
    """Hashes of the text ``key`` and of all texts that it leaves when one character is dropped."""
    return F.expr(
        f"array_distinct(transform(sequence(0, char_length({key})), "
        f"i -> xxhash64(if(i = 0, {key}, concat(left({key}, i - 1), substring({key}, i + 1))))))"
    )


def _one_error_apart(a: str, b: str) -> Column:
    """Whether two texts differ by one character added, dropped or replaced, or by two neighbours swapped."""
    swapped = (
        f"exists(sequence(1, char_length({a})), i -> concat(left({a}, i - 1), substring({a}, i + 1, 1), "
        f"substring({a}, i, 1), substring({a}, i + 2)) = {b})"
    )
    same_length = F.expr(f"char_length({a}) = char_length({b})")
    return (F.levenshtein(a, b, 2) == 1) | (same_length & (F.levenshtein(a, b, 2) == 2) & F.expr(swapped))


def address_key_repair(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    """Existing address keys that are one typing error away from a key without an address.

    Returns ``address_id, n_persons, candidates`` for every key of a well-formed person line that no address
    has, also without candidates. Two keys that are one error apart become equal when each drops one
    character or none, so only keys that share such a text are compared.
    """
    keys = addresses(address_lines(spark, data_dir)).select("address_id").distinct()
    used = persons(person_lines(spark, data_dir)).groupBy("address_id").agg(F.count("*").alias("n_persons"))
    lost = materialize(used.join(keys, "address_id", "left_anti"), "lost-keys")
    left = lost.select("address_id", F.explode(_one_left_out("address_id")).alias("rest"))
    right = keys.select(F.col("address_id").alias("candidate"), F.explode(_one_left_out("address_id")).alias("rest"))
    near = left.join(right, "rest").where(_one_error_apart("address_id", "candidate"))
    found = near.groupBy("address_id").agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))
    return lost.join(found, "address_id", "left").select(
        "address_id", "n_persons", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates")
    )


ADDRESS_KEY_REPAIR_SQL = f"""
WITH {PEOPLE_CTES_SQL},
keys AS (SELECT DISTINCT address_id FROM addresses),
lost AS (SELECT address_id, count(*) AS n_persons FROM persons
         WHERE address_id NOT IN (SELECT address_id FROM keys) GROUP BY address_id)
SELECT l.address_id, any_value(n_persons) AS n_persons,
       coalesce(list_sort(list(k.address_id) FILTER (WHERE k.address_id IS NOT NULL)), []) AS candidates
FROM lost l LEFT JOIN keys k ON damerau_levenshtein(l.address_id, k.address_id) = 1 GROUP BY l.address_id
"""
