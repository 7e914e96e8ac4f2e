"""Secret scanning with DataFrame functions, filtered by a trigram index.

From each rule's pattern a Boolean trigram query is derived: three-letter pieces
that every match must hold. The index lists, for each such trigram, the documents
in which it stands. Intersecting the lists leaves few candidates, and only these are
searched with the pattern. Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.leaves import bind
from tidepool.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a group (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Longer than any run that is dropped: the runs are maximal, so no shorter one hides a longer.
    Rule("hex", r"[0-9a-f]{16,}"),
)
# What stands between the lines of a key: blanks, line ends, also written as \\n, and marks of quotes and comments.
_BREAK = r"""(?:\\+[nrt]|[\x20\t\r\n"'`>#*|,+])*+"""
# A key reaches to its END line. Where that is missing, it reaches over its header fields and over what follows in
# long runs, padded runs or whole lines of base64. Possessive repeats don't recurse, however long the key is.
_KEY_BODY = (
    r"(?:(?:[^-]+|-(?!----))*+-{5,}END [A-Z ]*PRIVATE KEY-*"
    r"|(?:" + _BREAK + r"(?:Proc-Type|DEK-Info):\x20*[^\x20\t\r\n\\]+)*+"
    r"(?:" + _BREAK + r"(?:[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/]++=++(?![A-Za-z0-9]))"
    r"""|(?:\\+[rt]|[\x20\t"',+])*+(?:[\r\n]|\\+n)""" + _BREAK +
    r"""[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\"'`]|(?![\s\S]))))*+)""")
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abps]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
MOST_STRINGS = 100
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,keep:boolean>"
# Matches that are gathered before they are joined to the others, and code points in a block of text.
GROUP = 512
BLOCK = 1024


def _strings(items) -> set[str] | None:
    """All lower-cased strings that a part of a pattern matches, or None if they are too many."""
    found = {""}
    for op, arg in items:
        if op is sre.LITERAL:
            own = {chr(arg).lower()}
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
            own = {chr(value).lower() for _, value in arg}
        elif op is sre.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            own = None if None in parts else set().union(*parts)
        elif op is sre.SUBPATTERN:
            own = _strings(arg[3])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[:2] == (0, 1):
            own = _strings(arg[2])
            own = None if own is None else own | {""}
        else:
            own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that every match fulfils: of each, all trigrams of at least one alternative stand in the text."""
    clauses, run = [], []
    for item in [*parser.parse(pattern), None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        found = _strings(run) or {""}
        if min(map(len, found)) >= 3:
            each = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in found}
            clauses.append({a for a in each if not any(b < a for b in each)})
        run = [item] if item is not None and _strings([item]) is not None else []
    return clauses


def _candidates(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``key, rules``: for each document the kinds whose trigram query it fulfils."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({t for q in queries.values() for clause in q for part in clause for t in part})
    low = docs.select(F.col(key).alias("key"), F.lower(text).alias("low")).where("low is not null")
    index = low.select("key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in wanted]))).alias("trigram"))
    lists = stored(index, "trigram-index").groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def holds(clause) -> Column:
        return reduce(lambda a, b: a | b, [F.size(F.array_except(F.array(*map(F.lit, sorted(part))), "held")) == 0
                                           for part in sorted(clause, key=sorted)])
    kinds = [F.when(reduce(lambda a, b: a & b, map(holds, q)), F.lit(kind)) for kind, q in queries.items()]
    found = lists.select("key", F.array_compact(F.array(*kinds)).alias("rules")).where(F.size("rules") > 0)
    return stored(found, "secret-candidates")


def _fold(items: Column, piece_type: str, step) -> Column:
    """``at, out``: the last place and all pieces that ``step(at, item)`` gives as ``at, out``, item by item from place 0.

    Appending to an array copies it. Pieces are therefore gathered in groups that are joined once at the end, so
    the time stays in proportion to the number of items. ``items`` must be a bound variable.
    """
    def add(state: Column, found: Column) -> Column:
        return bind(found, lambda x: F.struct(x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    def group(at: Column, i: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(f"array<{piece_type}>").alias("out"))
        return F.aggregate(F.slice(items, i * GROUP + 1, GROUP), start, lambda state, x: add(state, step(state["at"], x)))

    groups = F.sequence(F.lit(0), F.floor(F.size(items) / GROUP).cast("int"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{piece_type}>>").alias("out"))
    return F.aggregate(groups, start, lambda state, i: add(state, group(state["at"], i)),
                       lambda state: F.struct(state["at"].alias("at"), F.flatten(state["out"]).alias("out")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches: leftmost, not overlapping, long enough; places count code points."""
    def pieces(matches: Column) -> Column:
        checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
        between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
        return F.arrays_zip(between.alias("gap"), matches.alias("match"), checked.alias("part"))

    def step(at: Column, x: Column) -> Column:
        start = at + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"),
                        (F.length(x["part"]) >= rule.length).alias("keep"))
        return F.struct(end.alias("at"), span.alias("out"))

    found = bind(bind(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), pieces), lambda x: _fold(x, SPAN, step)["out"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.filter(found, lambda s: s["keep"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
         out_col: str = "secrets") -> DataFrame:
    """The rows of ``docs`` with their secrets: an array of ``start, rank, kind, end`` in order of place.

    Null texts have none. Rows of equal or null ids are told apart only by their
    own text, which is always searched itself.
    """
    found = _candidates(docs, id_col, text_col, rules).select(F.col("key").alias("_secret_key"), F.col("rules").alias("_secret_rules"))
    rows = docs.join(found, docs[id_col].eqNullSafe(found["_secret_key"]), "left")
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    each = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        each.append(F.when(F.array_contains("_secret_rules", rule.kind), spans).otherwise(none)
                    if trigram_query(rule.pattern) else spans)
    spans = F.transform(F.array_sort(F.concat(*each)), lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))
    return rows.withColumn(out_col, spans).drop("_secret_key", "_secret_rules")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; of overlapping ones the first is named."""
    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK)
        held = F.slice(blocks, (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int"))
        return F.substring(F.array_join(held, ""), (start % BLOCK + 1).cast("int"), (end - start).cast("int"))

    def replaced(blocks: Column) -> Column:
        def step(at: Column, s: Column) -> Column:
            piece = F.when(s["start"] >= at, F.concat(cut(blocks, at, s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise("")
            return F.struct(F.greatest(at, s["end"]).alias("at"), piece.alias("out"))
        done = bind(spans, lambda x: _fold(x, "string", step))
        return bind(done, lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, (x["at"] + 1).cast("int"), F.length(text))))

    # Finding a place in a text takes a walk from its start, so places are looked up in short blocks of it.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bind(blocks, replaced)).otherwise(text)
