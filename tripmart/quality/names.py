"""Fuzzy name matching: city spelling variants and duplicate traveller registrations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import normalize_spelling
from tripmart.operators.joins import join_spread, lookup
from tripmart.operators.ordering import count_before, sum_before, with_running
from tripmart.session import materialize


def find_place_spellings(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each city spelling in the feeds with its count and the city's most frequent spelling.

    Spellings refer to the same city if they differ only in accents, case and whitespace.
    """
    occurrences = flights.selectExpr(
        "explode(array(origin, destination)) AS spelling"
    ).union(hotels.select("place"))
    spellings = materialize(
        occurrences.dropna()
        .groupBy("spelling")
        .agg(F.count("*").alias("uses"))
        .withColumn("city", normalize_spelling("spelling"))
    )
    preferred = spellings.groupBy("city").agg(
        F.min_by("spelling", F.struct(-F.col("uses"), "spelling")).alias("preferred")
    )
    return join_spread(spellings, preferred, ["city"]).drop("city")


def find_duplicate_registrations(users: DataFrame) -> DataFrame:
    """Return travellers matching one with a lower code, with the lowest code and the match count.

    Two travellers match if company and age are equal and their lower-cased, trimmed names are
    within edit distance 1. Equivalently, the names share a single-wildcard pattern: ``ana``,
    ``anna`` and ``anja`` all match ``an?a``. Matches are counted with running totals per pattern
    in code order, which avoids generating pairs no matter how many travellers share a name.
    """
    normalized_users = materialize(
        users.dropna(subset=["company", "age", "user_name"])
        .selectExpr("user_code", "company", "age", "trim(lower(user_name)) AS name")
        .withColumn("name_key", F.expr(_hash_key_sql("name")))
    )
    pattern_members = with_running(
        lookup(
            normalized_users.select("name_key", "user_code"),
            _find_shared_patterns(normalized_users),
            ["name_key"],
        ),
        group=["pattern"],
        order=["user_code"],
        earlier=count_before(),
        earlier_anchors=sum_before(F.col("is_anchor").cast("int")),
    )
    # Two different names are counted only in the one pattern where either is an anchor. Identical
    # names share every pattern, so exact matches are subtracted from each and added back once.
    return (
        pattern_members.groupBy("user_code")
        .agg(
            F.min("lowest_code").alias("same_as"),
            F.expr("sum(if(pattern = name_key, earlier, 0)) AS namesakes"),
            F.expr("sum(if(is_anchor, earlier, earlier_anchors)) AS met"),
            F.count_if("is_anchor").alias("anchored"),
        )
        .filter("same_as < user_code")
        .selectExpr(
            "user_code",
            "same_as",
            "met + namesakes * (1 - anchored) AS earlier_matches",
        )
    )


def _find_shared_patterns(users: DataFrame) -> DataFrame:
    """Return the shared patterns of each distinct name, with the ``lowest_code`` per pattern.

    The wildcard either replaces one letter or is inserted between two. A name is the pattern's
    *anchor* if the replaced letter differs from the previous one: ``anna`` matches ``ana`` through
    both ``a?na`` and ``an?a``, but anchors only the first. A name shared by several travellers is
    also returned as its own exact-match pattern.
    """
    names = users.groupBy("name_key", "company", "age", "name").agg(
        F.min("user_code").alias("lowest_code"), F.count("*").alias("people")
    )
    # A pattern has at most one name per letter of the alphabet, so window partitions stay small.
    by_pattern = Window.partitionBy("pattern")
    fuzzy_matches = (
        _wildcard_patterns(_filter_match_candidates(names))
        .withColumns(
            {
                "lowest_code": F.min("lowest_code").over(by_pattern),
                "names": F.count("*").over(by_pattern),
            }
        )
        .filter("names > 1")
        .drop("names")
    )
    exact_matches = names.filter("people > 1").selectExpr(
        "name_key", "name_key AS pattern", "false AS is_anchor", "lowest_code"
    )
    return materialize(fuzzy_matches.unionByName(exact_matches))


def _wildcard_patterns(names: DataFrame) -> DataFrame:
    """Compute the hash key of every ``pattern`` of each name, in time linear in the name's length.

    Letters before the wildcard are hashed with their offset from the start, and letters after it
    with their offset from the end. The hashes are combined with XOR, so advancing the wildcard by
    one letter is a single step of a running aggregate. Two seeds give 128 bits.
    """
    letters_sql = "array_append(array_remove(split(name, ''), ''), '')"
    letters = names.selectExpr(
        "name_key",
        "lowest_code",
        f"{_hash_key_sql('NULL')} AS peers",
        f"{letters_sql} AS letters",
    ).selectExpr(
        "name_key", "lowest_code", "peers", "posexplode(letters) AS (cut, letter)"
    )
    by_name = Window.partitionBy("name_key")
    preceding = by_name.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    letters = letters.withColumns(
        {
            "to_end": F.max("cut").over(by_name) - F.col("cut"),
            "previous": F.lag("letter", 1, "").over(by_name.orderBy("cut")),
        }
    )
    hash_parts = []
    for seed in (1, 2):
        prefix_hash = F.xxhash64(F.lit(seed), "cut", "letter")
        suffix_hash = F.xxhash64(F.lit(-seed), "to_end", "letter")
        running_xor = F.coalesce(
            F.bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(preceding), F.lit(0)
        )
        letters = letters.withColumn(
            f"hash{seed}", F.bit_xor(suffix_hash).over(by_name).bitwiseXOR(running_xor)
        )
        hash_parts.append(
            F.col(f"hash{seed}").bitwiseXOR(
                F.when(F.col("covered"), suffix_hash).otherwise(0)
            )
        )
    return (
        letters.withColumn("covered", F.explode(F.lit([False, True])))
        .filter("to_end > 0 OR NOT covered")
        .select(
            "name_key",
            F.unhex(F.md5(F.concat_ws(":", F.hex("peers"), *hash_parts))).alias(
                "pattern"
            ),
            F.expr("covered AND previous != letter AS is_anchor"),
            "lowest_code",
        )
    )


def _filter_match_candidates(names: DataFrame) -> DataFrame:
    """Keep names that share a prefix or suffix with another, so most skip pattern generation.

    One edit cannot affect both halves of a name, so two matching names share the first or last
    half of the shorter one. Its length is a name's own or one less, giving four blocking keys.
    """
    blocking_keys_sql = """explode(array(
        xxhash64(company, age, shorter, 'first', left(name, shorter DIV 2)),
        xxhash64(company, age, shorter, 'last', right(name, shorter - shorter DIV 2))
    )) AS half"""
    unmatched = (
        names.selectExpr(
            "*", "explode(array(length(name), length(name) - 1)) AS shorter"
        )
        .selectExpr("lowest_code", blocking_keys_sql)
        .groupBy("half")
        .agg(F.min("lowest_code").alias("lowest_code"), F.count("*").alias("names"))
        .filter("names = 1")
        .groupBy("lowest_code")
        .count()
        .filter("count = 4")
    )
    return names.join(unmatched.hint("merge"), "lowest_code", "left_anti")


def _hash_key_sql(text_expr: str) -> str:
    """Return SQL that hashes company, age and a string of any length into a 128-bit key."""
    return f"unhex(md5(concat_ws(':', age, length(company), company, {text_expr})))"
