"""Secret scanning with a trigram index over the documents.

Every rule's pattern is turned into a Boolean query: the trigrams that any match must contain, with
one alternative for each way to write it. The index holds, for the trigrams that rules ask for,
the documents that contain them. Intersecting the postings gives each rule's candidates, which its
pattern then verifies. A rule without mandatory trigrams, such as long hexadecimal strings, is tried
on every document. The index folds case, so it never misses a match.
"""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: The part of a match that must have `least` characters; 0 is the whole match.
    part: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    # With the key itself, if its end is there.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=:,\s-]*?-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"(?:xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
)
BASE_KINDS = ("assign", "access", "hex")
GAP = "\0"


def _readings(items) -> list[str]:
    """Ways to write a parsed pattern, with GAP for what isn't fixed text."""
    choices = []
    for op, value in items:
        if op is sre.LITERAL:
            choices.append([chr(value).lower()])
        elif op is sre.SUBPATTERN:
            choices.append(_readings(value[-1]))
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in value):
            choices.append([chr(c).lower() for _, c in value])
        elif op is sre.BRANCH:
            choices.append([r for branch in value[1] for r in _readings(branch)])
        elif op is sre.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is sre.LITERAL:
            choices.append(["", *_readings(value[2])])
        elif op is sre.MAX_REPEAT and value[0] >= 1:
            choices.append([r + GAP for r in _readings(value[2])])
        else:
            choices.append([GAP])
    return ["".join(x) for x in product(*choices)]


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of trigrams that must all occur; empty if nothing is mandatory."""
    alternatives = {
        tuple(sorted({r[i : i + 3] for i in range(len(r) - 2) if GAP not in r[i : i + 3]}))
        for r in _readings(_parser.parse(pattern))
    }
    return [] if () in alternatives else sorted(map(list, alternatives))


def postings(docs: DataFrame, trigrams: list[str], key: str, text: str) -> DataFrame:
    """(doc, trigram) for each of the given trigrams that a document contains in either case."""
    folded = docs.select(F.col(key).alias("doc"), F.lower(text).alias("folded"))
    found = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("doc", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], key: str, text: str) -> DataFrame:
    """(doc, kinds): the rules whose trigram query a document satisfies."""
    queries = [(r.kind, n, len(terms), t) for r in rules for n, terms in enumerate(trigram_query(r.pattern)) for t in terms]
    terms = docs.sparkSession.createDataFrame(queries, "kind string, alternative int, terms int, trigram string")
    return (
        postings(docs, sorted({q[3] for q in queries}), key, text)
        .join(F.broadcast(terms), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc", "kind", "alternative", "terms")
        .agg(F.count_distinct("trigram").alias("found"))
        .where("found = terms")
        .groupBy("doc")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches of a rule as structs, in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.regexp_extract_all(text, pattern, F.lit(rule.part))
    # A match starts after the text between matches so far and the matches before it.
    between = F.split(text, pattern, -1)
    rows = F.arrays_zip(matches.alias("match"), parts.alias("part"), between.alias("gap"))
    total = F.aggregate(
        F.slice(rows, 1, F.size(matches)),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)").alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.when(
                F.length(x["part"]) >= rule.least,
                F.array_append(
                    acc["spans"],
                    F.struct(
                        (acc["at"] + F.length(x["gap"])).alias("start"),
                        F.lit(order).alias("rank"),
                        (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                        F.lit(rule.kind).alias("kind"),
                    ),
                ),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(text.rlike(rule.pattern), total)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `secret_spans` to every row: array<struct<start, rank, end, kind>>, by start, then rule.

    Positions are code points, the end is exclusive. A null or empty text has no spans. Rows with a null
    or repeated key are scanned like others, and a column named secret_spans is replaced.
    """
    found = candidates(docs, rules, key, text).withColumnsRenamed({"doc": "_doc", "kinds": "_kinds"})
    content = F.coalesce(F.col(text), F.lit(""))
    spans = [
        F.when(F.array_contains("_kinds", r.kind), _spans(content, r, n)) if trigram_query(r.pattern) else _spans(content, r, n)
        for n, r in enumerate(rules)
    ]
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    return (
        docs.join(found, F.expr(f"`{key}` <=> _doc"), "left")
        .withColumn("secret_spans", F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans])))
        .drop("_doc", "_kinds")
    )


def mask_secrets(found: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span of `secret_spans` in the text by a mask; overlapping spans share one."""
    kept = F.aggregate(
        "secret_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(
                x["start"] >= acc["at"],
                F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, x["start"] - acc["at"]), F.lit(mask)),
            ).otherwise(acc["out"]).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, F.length(F.col(text)))),
    )
    return found.withColumn(text, F.when(F.size("secret_spans") > 0, kept).otherwise(F.col(text)))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the common kinds and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).select("doc_id", "secret_spans")
    of = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[of(k) for k in BASE_KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secret_spans")).alias("spans"),
    )
