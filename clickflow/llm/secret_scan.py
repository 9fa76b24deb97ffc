"""Find passwords, keys and tokens in texts, with a trigram index in front of the patterns.

A pattern like ``token = "..."`` can only match where ``tok``, ``oke`` and ``ken`` all stand.
Such mandatory trigrams are derived from each rule's regular expression, as a Boolean query.
An inverted index lists the documents of every trigram that some rule needs; intersecting
its postings leaves few candidates, and only these are searched with the pattern itself.
Rules without mandatory trigrams, like a run of hexadecimal digits, search all texts.

All work on rows is done by Spark's own functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from re import _constants as node
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import fresh_dir


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have ``least`` characters (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\x00-\x20/:@]{1,100}:[^\x00-\x20/@]{1,100}@"),
)
MOST_STRINGS = 64
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"

Clause = list[frozenset[str]]


# Trigram queries.

def _strings(items: Iterable) -> set[str] | None:
    """All strings that these parts of a pattern match, in lower case; None when there are many."""
    found = {""}
    for op, arg in items:
        if op is node.LITERAL:
            more = {chr(arg).lower()}
        elif op is node.IN and all(kind is node.LITERAL for kind, _ in arg):
            more = {chr(x).lower() for _, x in arg}
        elif op is node.SUBPATTERN:
            more = _strings(arg[-1])
        elif op is node.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif op is node.MAX_REPEAT and arg[1] == 1:
            more = _strings(arg[2])
            more = None if more is None else more | {""} if arg[0] == 0 else more
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """What every match holds: one of the trigram sets of each clause.  No clause: matches may lack any trigram."""
    clauses, runs = [], {""}

    def close() -> None:
        sets = {frozenset(r[i:i + 3] for i in range(len(r) - 2)) for r in runs}
        if all(sets):
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))

    for item in _parser.parse(pattern):
        more = _strings([item])
        if more is None or len(runs) * len(more) > MOST_STRINGS:
            close()
            runs = more or {""}
        else:
            runs = {a + b for a in runs for b in more}
    close()
    return clauses


def narrowed(queries: dict[str, list[Clause]], keep: int = 2) -> dict[str, list[Clause]]:
    """The same queries with at most ``keep`` trigrams in a set: those that most sets share, so the index stays small."""
    shared = Counter(t for query in queries.values() for clause in query for trigrams in clause for t in trigrams)
    return {kind: [[frozenset(sorted(s, key=lambda t: (-shared[t], t))[:keep]) for s in clause] for clause in query]
            for kind, query in queries.items()}


# The index.

def _key() -> Column:
    """Names a row; rows that share a name share their trigrams, which may add candidates but loses none."""
    return F.xxhash64("doc_id", "text")


def index_trigrams(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """``trigram, key``: the postings of these trigrams, in any case, over ``doc_id, text``."""
    lower = docs.select(_key().alias("key"), F.lower("text").alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in sorted(trigrams)]))
    return lower.select(F.explode(present).alias("trigram"), "key")


def candidates(postings: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """``key, kinds``: the rules whose query a document's trigrams meet."""
    def met(query: list[Clause]) -> Column:
        clauses = [[F.array_size(F.array_except(F.array(*map(F.lit, sorted(s))), "trigrams")) == 0 for s in c] for c in query]
        return _all([_any(c) for c in clauses])

    found = postings.groupBy("key").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*[F.when(met(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("key", kinds.alias("kinds")).where(F.array_size("kinds") > 0)


def _any(tests: list[Column]) -> Column:
    first, *rest = tests
    for x in rest:
        first = first | x
    return first


def _all(tests: list[Column]) -> Column:
    return ~_any([~x for x in tests])


# Verification.

def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column, block: int = 256) -> Column:
    """The sums of the first 1, 2, ... numbers of an array, by blocks, so that long arrays stay cheap."""
    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def in_block(xs: Column, before: Column) -> Column:
        return _bound(before, lambda b: F.transform(xs, lambda _, i: b + total(F.slice(xs, 1, i + 1))))

    def in_all(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.array_size(xs), F.lit(block))
        blocks = F.transform(starts, lambda s: F.slice(xs, s, block))
        return _bound(blocks, lambda bs: _bound(F.transform(bs, total), lambda sums: F.flatten(
            F.transform(bs, lambda b, i: in_block(b, total(F.slice(sums, 1, i)))))))

    return _bound(numbers, lambda xs: F.when(F.array_size(xs) > 0, in_all(xs)).otherwise(F.array().cast("array<bigint>")))


def _matches(rule: Rule, rank: int) -> Column:
    """The spans of a rule's leftmost matches that don't overlap, in code points.

    The lengths of the matches and of the pieces between them add up to places.
    """
    pattern = F.lit(rule.pattern)
    none = F.array().cast(SPANS)

    def spans(matches: Column) -> Column:
        between = F.transform(F.split("text", rule.pattern, -1), F.length)
        ends = running_sums(F.zip_with(between, matches, lambda gap, m: gap + F.coalesce(F.length(m), F.lit(0))))
        values = matches if rule.group == 0 else F.regexp_extract_all("text", pattern, F.lit(rule.group))
        found = F.transform(F.arrays_zip(matches.alias("match"), values.alias("value"), ends.alias("end")), lambda m: F.struct(
            (m["end"] - F.length(m["match"])).alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
            F.lit(rule.kind).alias("kind"), F.length(m["value"]).alias("size")))
        # the last piece has no match after it
        kept = F.filter(found, lambda m: m["size"] >= rule.least)
        return F.transform(kept, lambda m: F.struct(m["start"], m["rank"], m["end"], m["kind"]))

    return _bound(F.regexp_extract_all("text", pattern, F.lit(0)),
                  lambda matches: F.when(F.array_size(matches) > 0, spans(matches)).otherwise(none))


def find_secrets(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """``doc_id, secrets``: every row of ``doc_id, text`` with the spans of its secrets.

    ``secrets`` holds ``start, rank, end, kind``, by start and then in the order of ``rules``;
    spans count code points, and the end is exclusive.  A null or empty text has none.  Repeated
    rows and null ids stay as they are, and other columns are ignored.  The candidates are
    stored in the session's work folder; Spark broadcasts them only while their files are small.
    """
    rules, spark = list(rules), docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = narrowed({r.kind: q for r in rules if (q := trigram_query(r.pattern))})
    wanted = {t for query in queries.values() for clause in query for trigrams in clause for t in trigrams}
    if wanted:
        path = fresh_dir(spark, "secret-candidates")
        candidates(index_trigrams(docs, wanted), queries).write.parquet(path)
        docs = docs.withColumn("key", _key()).join(spark.read.parquet(path), "key", "left")
    else:
        docs = docs.withColumn("kinds", F.lit(None).cast("array<string>"))

    none = F.array().cast(SPANS)
    found = [F.when(F.array_contains("kinds", r.kind), _matches(r, i)).otherwise(none) if r.kind in queries
             else _matches(r, i) for i, r in enumerate(rules)]
    return docs.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
