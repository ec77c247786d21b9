"""Secrets in texts, by patterns and by entropy, with built-in column functions only.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Beyond
these, runs of key-like characters are candidates: a window slides over each, the counts
of the characters in it are kept up to date by adding the one that enters and removing the
one that leaves, and with them the Shannon entropy. A candidate with a window over its
character class's limit is reported, unless the allow-list knows its form. A date or the
folders of a path at its start are set aside first, and what follows them is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern, the group whose length counts, and its least length, in order of kind.
PATTERNS = {
    "assign": (r"""((?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    "access": (r"(AKIA[A-Z0-9]{12,})", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
#: Runs that may be secrets by their randomness: mixed letters and digits, 20 or longer.
CANDIDATE = r"((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,})"
WINDOW = 20
#: Bits a character from which a window counts as random, by the characters in the run.
ENTROPY_LIMITS = {"hexadecimal": (r"^[0-9a-fA-F]+$", 3.0), "lower": (r"^[0-9a-z]+$", 3.5), "mixed": (r"", 3.8)}
#: Whole runs that are random but no secrets: UUIDs, and placeholders, which hold nothing but
#: the words of one and short numbers.
ALLOWED = (
    r"(?i)^(?:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"|(?:(?:example|placeholder|sample|dummy|test|your|my|here|api|access|secret|token|key|password|user|name|id|x{3,}|\d{1,4}(?!\d))[/_=+-]*){1,20})$"
)
#: What may stand before a secret in one run: a date, or a path's folders, named by words or short numbers.
LEAD = r"^(?:\d{4}-\d\d-\d\d[T_-]|(?:/(?:[A-Z]?[a-z_-]+\d{0,4}|\d{1,4})){1,30}/)"


def _spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end of every match, leftmost first and without overlap, whose ``group``
    has ``least`` characters or more. Positions follow from the lengths of the matches and
    of the text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    counted = matches if group == 1 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("hit"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.coalesce(F.length(piece["counted"]), F.lit(0)) >= least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.aggregate(pieces, start, step, lambda state: state["found"])


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a
    row. The state holds the count of every ASCII character in the window and the sum of
    count x log2(count); one step changes two counts and two terms of the sum."""
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    state = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("seen")
    )
    entering = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("old"))

    def step(s: Column, c: Column) -> Column:
        new, old = c["new"], c["old"]
        same = new == old
        more = F.get(s["counts"], new)
        less = F.when(old >= 0, F.get(s["counts"], F.greatest(old, F.lit(0)))).otherwise(F.lit(0))
        change = weight(more + 1) - weight(more) + F.when(old >= 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0))
        total = s["total"] + F.when(same, F.lit(0.0)).otherwise(change)
        counts = F.transform(s["counts"], lambda n, i: n + (i == new).cast("int") - (i == old).cast("int"))
        seen = s["seen"] + 1
        entropy = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(s["best"], entropy).alias("best"), seen.alias("seen"))

    characters = F.slice(entering, 1, F.length(run))
    return F.aggregate(characters, state, step, lambda s: s["best"])


def _random_runs(text: Column) -> Column:
    """Spans of candidates that, behind their lead, pass the entropy limit of their class and
    aren't allowed."""
    runs = F.arrays_zip(
        _spans(text, CANDIDATE, 1, WINDOW).alias("span"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(1)).alias("run")
    )

    judged = F.transform(runs, lambda item: F.struct(item["span"].alias("span"), F.regexp_replace(item["run"], LEAD, "").alias("run")))

    def random(item: Column) -> Column:
        limit = F.lit(ENTROPY_LIMITS["mixed"][1])
        for name in ("lower", "hexadecimal"):
            form, bits = ENTROPY_LIMITS[name]
            limit = F.when(item["run"].rlike(form), F.lit(bits)).otherwise(limit)
        return ~item["run"].rlike(ALLOWED) & (window_entropy(item["run"]) >= limit)

    return F.transform(F.filter(judged, random), lambda item: item["span"])


def scan(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id``, ``found``: an array of (start, rank, kind, end) in order, with
    positions in code points and the end exclusive. Kinds are those of ``PATTERNS`` and
    ``random``. A null text counts as empty and has none. Repeated rows each give a row;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = {kind: _spans(text, *rule) for kind, rule in PATTERNS.items()} | {"random": _random_runs(text)}

    def tag(rank: int, kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"))

    tagged = [F.transform(spans, tag(rank, kind)) for rank, (kind, spans) in enumerate(kinds.items())]
    return docs.select("doc_id", F.sort_array(F.concat(*tagged)).alias("found"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of pattern matches of each kind, the SHA-256 of their list,
    and the list of all spans, written as kind:start:end and joined by commas."""
    found = F.col("found")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    return scan(docs).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(F.filter(found, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(found).alias("spans"),
    )
