"""Find secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Known forms are assignments (``password=...``), access keys (``AKIA...``) and long hexadecimal strings. For other
secrets, every unbroken string of letters, digits and ``+/_-`` is a candidate. A window slides over it and the
Shannon entropy of the characters in the window is kept up to date from their counts: one character leaves, one
enters. Each character class has its own limit, since sixteen hexadecimal digits can't reach the entropy of mixed
letters and digits. Candidates on the allow list are not reported. Of a candidate that known forms cover in part, what
they leave uncovered is reported, since it belongs to the same secret.

A span is a struct (kind, from, to) with positions in code points, the end exclusive. Everything is a built-in
DataFrame function. A null or empty text has no spans. Texts and strings in them may be of any length: the time grows in
proportion. Other columns and repeated rows stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (kind, pattern, the value's group in it, least length of the value)
KNOWN = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = ("assign", "access", "hex", "entropy")
# Patterns that quickly tell whether a text can hold a span of each kind.
_HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# Matches are collected in blocks of this many.
BLOCK = 1000
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# Bits a character that a window of each class must reach; 20 different characters have 4.32. Of random keys of 20
# characters, 97% of the hexadecimal ones reach their limit and 99% of those of one case (base32, base36) and of mixed
# case; longer keys do so more often. Strings of no such class, such as names with signs in them, need more.
HEX_BITS, ONE_CASE_BITS, MIXED_BITS, OTHER_BITS = 3.0, 3.3, 3.6, 3.8
_HEX = r"^([0-9a-f]+|[0-9A-F]+)$"
# A run of letters of one case with digits, as long as the window. It is looked at from its start alone.
_ONE_CASE = "|".join(
    rf"(?<![{a}0-9])(?=[{a}]*+[0-9])(?=[0-9]*+[{a}])[{a}0-9]{{{WINDOW},}}" for a in ("a-z", "A-Z"))
_MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
# Candidates that match one of these are harmless: numbers, words joined by one kind of sign, paths, UUIDs, samples.
# Repeated groups are possessive, which keeps Java's stack short on long strings.
ALLOWED = (
    r"^[0-9+/_-]+$", r"^[A-Za-z]+$", r"^[A-Za-z]+(?:[_/-][A-Za-z]++)++$",
    r"^/?(?:[a-z0-9_-]{1,16}+/)++[a-z0-9_-]{0,16}$",
    r"^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$", r"(?i)example|sample|dummy|placeholder",
)


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.cast("long").alias("from"), end.cast("long").alias("to"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right: array of (match, from).

    The pieces between the matches give the positions: a match starts after the pieces and matches before it. Appending
    copies an array, so matches are collected in blocks, and these in turn.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("between"))
    kind = "array<struct<match:string,from:int>>"

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["between"])
        return F.struct(
            (start + F.length(pair["found"])).alias("end"),
            F.array_append(state["out"], F.struct(pair["found"].alias("match"), start.alias("from"))).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["end"].alias("end"), F.array().cast(kind).alias("out"))
        return _let(F.aggregate(block, start, add), lambda done: F.struct(
            done["end"].alias("end"), F.array_append(state["out"], done["out"]).alias("out")))

    def in_blocks(pairs: Column) -> Column:
        # The last piece has no match after it.
        firsts = F.sequence(F.lit(1), F.size(pairs) - 1, F.lit(BLOCK))
        blocks = F.transform(firsts, lambda i: F.slice(pairs, i, F.least(F.lit(BLOCK), F.size(pairs) - i)))
        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda state: state["out"]))

    return _let(pairs, lambda pairs: F.when(F.size(pairs) > 1, in_blocks(pairs)).otherwise(F.array().cast(kind)))


def known_spans(text: Column) -> Column:
    """Spans of the known forms, leftmost and without overlap within each kind."""
    none = F.array().cast("array<struct<kind:string,from:bigint,to:bigint>>")
    kinds = []
    for kind, pattern, group, least in KNOWN:
        long_enough = F.filter(
            _matches(text, pattern),
            lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)
        spans = F.transform(long_enough, lambda m: _span(kind, m["from"], m["from"] + F.length(m["match"])))
        kinds.append(F.when(text.rlike(_HINTS[kind]), spans).otherwise(none))
    return F.concat(*kinds)


def highest_entropy(candidate: Column, window: int = WINDOW, enough: Column | float = float("inf")) -> Column:
    """The largest entropy, in bits a character, of any ``window`` neighbouring characters of a string.

    The windows after one that has ``enough`` are not looked at.

    With n(c) the count of c in the window, the entropy is log2(w) - sum(n log2 n) / w. A step changes two terms.
    """
    terms = F.array(*[F.lit(0.0)], *[F.expr(f"{n} * log2({n}D)") for n in range(1, window + 1)])

    def term(count: Column) -> Column:
        return F.element_at(terms, count + 1)

    # The counts are the letters of a string, A for none: changing one is a single step.
    zero = ord("A")

    def count(state: Column, symbol: Column) -> Column:
        return F.ascii(F.substring(state["counts"], symbol, F.lit(1))) - zero

    def entropy(state: Column) -> Column:
        return F.log2(F.lit(float(window))) - state["least"] / window

    def step(state: Column, pair: Column) -> Column:
        enters, leaves = pair["enters"], pair["leaves"]
        more, less = count(state, enters), count(state, leaves)
        same, full = enters == leaves, leaves > 0
        change = term(more + 1) - term(more) + F.when(full, term(less - 1) - term(less)).otherwise(0.0)
        total = F.when(same, state["total"]).otherwise(state["total"] + change)
        counts = F.overlay(state["counts"], F.char(more + zero + 1), enters)
        counts = F.when(full, F.overlay(counts, F.char(less + zero - 1), leaves)).otherwise(counts)
        counts = F.when(same, state["counts"]).otherwise(counts)
        least = F.when(pair["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.when(entropy(state) >= enough, state).otherwise(
            F.struct(counts.alias("counts"), total.alias("total"), least.alias("least")))

    def pairs(symbols: Column) -> Column:
        return F.transform(symbols, lambda symbol, i: F.struct(
            symbol.alias("enters"), F.when(i >= window, F.get(symbols, i - window)).otherwise(0).alias("leaves"),
            (i + 1 >= window).alias("full")))

    symbols = F.transform(F.regexp_extract_all(candidate, F.lit("(?s)."), F.lit(0)),
                          lambda symbol: F.instr(F.lit(_SYMBOLS), symbol))
    start = F.struct(F.lit(chr(zero) * len(_SYMBOLS)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"))
    return F.aggregate(_let(symbols, pairs), start, step, entropy)


def _uncovered(start: Column, end: Column, known: Column) -> Column:
    """Spans of kind ``entropy`` for what ``known`` leaves of a candidate."""
    inside = F.array_sort(F.transform(
        F.filter(known, lambda k: (k["from"] < end) & (k["to"] > start)),
        lambda k: F.struct(k["from"].alias("from"), k["to"].alias("to"))))
    after_all = F.array(F.struct(end.cast("long").alias("from"), end.cast("long").alias("to")))

    def add(state: Column, k: Column) -> Column:
        gap = F.array_append(state["out"], _span("entropy", state["at"], k["from"]))
        return F.struct(F.greatest(state["at"], k["to"]).alias("at"),
                        F.when(k["from"] > state["at"], gap).otherwise(state["out"]).alias("out"))

    first = F.struct(start.cast("long").alias("at"),
                     F.array().cast("array<struct<kind:string,from:bigint,to:bigint>>").alias("out"))
    return F.aggregate(F.concat(inside, after_all), first, add, lambda state: state["out"])


def entropy_spans(text: Column, known: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of kind ``entropy``: candidates with a window above their class's limit, without what ``known`` covers."""
    def suspicious(m: Column) -> Column:
        value, start = m["match"], m["from"]
        harmless = F.lit(False)
        for pattern in allowed:
            harmless = harmless | value.rlike(pattern)
        covered = F.exists(known, lambda k: (k["from"] <= start) & (k["to"] >= start + F.length(value)))
        limit = (F.when(value.rlike(_HEX), HEX_BITS).when(value.rlike(_ONE_CASE), ONE_CASE_BITS)
                 .when(value.rlike(_MIXED), MIXED_BITS).otherwise(OTHER_BITS))
        return F.when(harmless | covered, False).otherwise(
            _let(limit, lambda limit: highest_entropy(value, enough=limit) >= limit))

    none = F.array().cast("array<struct<kind:string,from:bigint,to:bigint>>")
    spans = F.flatten(F.transform(F.filter(_matches(text, CANDIDATE), suspicious),
                                  lambda m: _uncovered(m["from"], m["from"] + F.length(m["match"]), known)))
    return F.when(text.rlike(r"[A-Za-z0-9+/_-]{20}"), spans).otherwise(none)


def _in_order(spans: Column) -> Column:
    """By start, then kind in the order of ``KINDS``."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["from"].alias("from"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("order"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")


def find_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``documents`` as one struct column ``row``, with ``known`` (spans of known forms) and ``spans`` (all)."""
    # A generator keeps the optimizer from computing the spans again for each use.
    return (
        documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
        .withColumn("known", F.explode(F.array(known_spans(F.coalesce("row.text", F.lit(""))))))
        .withColumn("added", F.explode(F.array(
            entropy_spans(F.coalesce("row.text", F.lit("")), F.col("known"), allowed))))
        .select("row", _in_order(F.col("known")).alias("known"),
                _in_order(F.concat("known", "added")).alias("spans"))
    )


def secret_report(documents: DataFrame) -> DataFrame:
    """A row for each document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of all spans, by start; ``base_sha256`` is the digest of that list without the
    spans found by entropy.
    """
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents).select(
        "row.doc_id", *[count(kind) for kind, *_ in KNOWN], F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``, and ``n_chars`` brought up to date."""
    text, spans = F.col("row.text"), F.col("spans")

    def without_secrets(first: Column) -> Column:
        """The text from one span, the first of a block, to the next block's. Long texts are only copied once a block."""
        begin = F.when(first == 1, 0).otherwise(F.get(spans, first - 1)["from"])
        stop = F.coalesce(F.get(spans, first - 1 + BLOCK)["from"], F.length(text))
        covered = F.array_max(F.transform(F.slice(spans, 1, first - 1), lambda s: s["to"]))

        def cut_all(part: Column) -> Column:
            def between(start: Column, length: Column) -> Column:
                return F.substring(part, (start - begin + 1).cast("int"), length.cast("int"))

            def cut(state: Column, span: Column) -> Column:
                gap = between(state["end"], F.greatest(span["from"] - state["end"], F.lit(0)))
                joined = F.when(span["from"] >= state["end"], F.concat(state["out"], gap, F.lit(mark)))
                return F.struct(F.greatest(state["end"], span["to"]).alias("end"),
                                joined.otherwise(state["out"]).alias("out"))

            start = F.struct(F.greatest(begin, covered).cast("long").alias("end"), F.lit("").alias("out"))
            return F.aggregate(F.slice(spans, first, BLOCK), start, cut, lambda s: F.concat(
                s["out"], between(s["end"], F.greatest(stop - s["end"], F.lit(0)))))

        return _let(F.substring(text, (begin + 1).cast("int"), (stop - begin).cast("int")), cut_all)

    clean = F.array_join(F.transform(F.sequence(F.lit(1), F.size(spans), F.lit(BLOCK)), without_secrets), "")
    found = find_secrets(documents).withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text))
    return found.select(*[
        F.col("clean").alias(c) if c == "text"
        else F.when(F.size("spans") > 0, F.length("clean")).otherwise(F.col("row.n_chars")).cast(kind).alias(c)
        if c == "n_chars" else F.col(f"row.`{c}`") for c, kind in documents.dtypes])
