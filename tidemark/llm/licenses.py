"""License scanning by votes on diagonals.

Short runs of words in every document are joined to the places where they stand in license texts. Runs that agree on
where the license would start lie on one diagonal and vote for it. Diagonals next to each other are merged, so that words
too many or too few don't split a match. Each merged candidate is then verified: its votes are followed through
the license, and it is kept if enough of the license's words are found in order, with few others between them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.license_texts import BASE_PHRASES, TEXTS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Diagonals that start at most so many words apart belong to one match, and a few more for a long license.
SLACK = 2
#: Licenses from this number of words are found by runs of three words, which prose rarely shares; shorter ones by pairs.
LONG = 20
#: Share of a license's words that may be missing, replaced or added.
EDITED = 0.12


def license_places(spark: SparkSession) -> DataFrame:
    """(gram hash, place) for every run of words of every license, with what is known of the license."""
    rows = []
    for n, (label, text) in enumerate(BASE_PHRASES + TEXTS):
        words = [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]
        size = 3 if len(words) >= LONG else 2
        rows += [(n, label, n < len(BASE_PHRASES), len(words), size, i, words[i : i + size]) for i in range(len(words) - size + 1)]
    table = spark.createDataFrame(rows, "phrase int, label string, exact boolean, n int, size int, place int, words array<string>")
    gram = F.when(F.col("size") == 2, _gram("words", F.lit(0), 2)).otherwise(_gram("words", F.lit(0), 3))
    return table.select(gram.alias("gram"), "phrase", "label", "exact", "n", "size", "place")


def _gram(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), at + i) for i in range(size)])


def _found(hits: Column, size: Column) -> Column:
    """Follow (place in the license, place in the text) of runs of words in order.

    Returns the number of the license's words that are found, and where they start and end in the text.
    """
    number = lambda x: F.lit(x).cast("int")
    start = F.struct(number(0).alias("words"), number(None).alias("first"), number(0).alias("place"), number(0).alias("at"))

    def step(state: Column, hit: Column) -> Column:
        # Words that the run before has covered already.
        known = F.greatest(state["place"] - hit["place"], number(0))
        return F.when(hit["at"] + known < state["at"], state).otherwise(F.struct(
            (state["words"] + size - known).alias("words"), F.coalesce(state["first"], hit["at"]).alias("first"),
            (hit["place"] + size).alias("place"), (hit["at"] + size).alias("at"),
        ))

    return F.aggregate(F.array_sort(hits), start, step)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licenses in every document, whole or as a statement.

    Returns for each row of `docs`: doc_id, n_words, matches (array<struct<label, exact, start, share>>
    by start). `exact` marks a base phrase standing word for word. A null or empty text has no words and
    no matches. Repeated rows each get their own result, a null key stays null, other columns are left out.
    """
    spark = docs.sparkSession
    words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("doc_id"),
        F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "").alias("words"),
    )
    # All pairs, all runs of three, and one more entry: its place is the number of words, and it keeps documents without a match.
    end, size = F.lit(0).cast("long"), F.size("words")
    runs = [F.transform("words", lambda _, i: _gram("words", i, 2)), F.transform("words", lambda _, i: _gram("words", i, 3))]
    grams = words.select("row", "doc_id", size.alias("all"), F.posexplode(F.concat(*runs, F.array(end))).alias("at", "gram"))
    grams = grams.withColumn("at", F.when(F.col("at") < F.col("all"), F.col("at")).otherwise(F.col("at") - F.col("all")))
    ends = spark.range(1).select(
        end.alias("gram"), F.lit(-1).alias("phrase"), F.lit(None).cast("string").alias("label"),
        F.lit(False).alias("exact"), F.lit(1).alias("n"), F.lit(1).alias("size"), F.lit(0).alias("place"),
    )
    of_license = ["row", "doc_id", "phrase", "label", "exact", "n", "size"]
    # A diagonal with very few of a long license's votes is there by chance.
    enough = F.when(F.col("exact"), F.col("n") - 1).otherwise(F.greatest(F.lit(1), F.floor(F.col("n") / 50)))
    votes = (
        grams.join(F.broadcast(license_places(spark).union(ends)), "gram")  # as many rows as the licenses have words
        .repartition("row")
        .groupBy(*of_license, (F.col("at") - F.col("place")).alias("start"))
        .agg(F.collect_list("place").alias("places"))
        .where(F.size("places") >= enough)
    )
    along = Window.partitionBy("row", "phrase").orderBy("start")
    slack = SLACK + F.floor(F.col("n") / 20)
    apart = F.col("exact") | F.coalesce(F.col("start") - F.lag("start").over(along) > slack, F.lit(True))
    hits = F.transform("places", lambda p: F.struct(p.alias("place"), (p + F.col("start")).alias("at")))
    found = F.col("found")
    # Words of the license that are missing in the text, or others that stand between its words.
    edits = F.greatest(F.col("n") - found["words"], found["at"] - found["first"] - found["words"])
    matches = (
        votes.withColumn("match", F.sum(apart.cast("int")).over(along))
        .groupBy(*of_license, "match")
        .agg(F.flatten(F.collect_list(hits)).alias("hits"))
        .withColumn("found", _found(F.col("hits"), F.col("size")))
        .select("row", "doc_id", "phrase", "label", "exact", found["first"].alias("start"), (1 - edits / F.col("n")).alias("share"))
        .where(F.col("share") >= 1 - EDITED)
    )
    found = F.when(F.col("phrase") >= 0, F.struct("start", "label", "exact", "share"))
    return matches.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("phrase") < 0, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(found)).alias("matches"),
    ).drop("row")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document and where the base phrases stand."""
    found = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    exact = F.filter("matches", lambda m: m["exact"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.withColumn("base", exact).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["start"])).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
