"""Secrets in texts: known forms, and strings too random to be words.

All work is done by Spark's own functions.  Three known forms are searched for:
values assigned to names such as ``password``, access key ids, and long runs of
hexadecimal digits.  Beside them, long strings of more than one kind of characters (capitals,
small letters, digits) are measured with a sliding window: if the characters of some window have
an entropy typical of random ones of their class, the string counts as a secret.  The window
carries the count of each character with it, and only those of the character that enters and of
the one that leaves change.  Words and numbers between separators, as in web addresses and
identifiers, are taken out before, for many different words together look random too.
Long strings are measured in parts that overlap by a window, until one is found random.  Parts that
match an allow-list (such as example keys or placeholders) and UUIDs are passed over.

Positions count code points; ends are exclusive.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in their order: pattern, group to measure, least length of it.
FORMS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Strings whose entropy is measured.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Parts between separators that are words, joined words or numbers, with a number behind them or not.
ORDINARY = r"(?<![A-Za-z0-9])(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]*+|[0-9]++)(?![A-Za-z0-9])"
#: Characters of a long string that are measured together.
PART = 240
#: Least entropy in bits a character of a suspicious window, by the class of the string.
HEX_BITS, MIXED_BITS = 3.0, 3.7
#: Parts that are no secrets, however random they look, and whole strings.
ALLOWED = r"(?i)example|placeholder|redacted|dummy|x{6,}|0{8,}"
ALLOWED_WHOLE = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"

SPAN = "struct<start:int,kind:int,end:int>"
KINDS = (*FORMS, "entropy")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is looked at."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column], group: int = 0) -> Column:
    """Spans of the matches of which ``keep`` accepts the ``group``.

    Matches and the pieces between them alternate, so their lengths add up to
    the positions.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.length(match["all"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        spans = F.when(keep(match["value"]), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def matches(n: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(n))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.slice(between, 1, F.size(between) - 1).alias("before"), matches(0).alias("all"), matches(group).alias("value")
    )
    return F.when(text.rlike(pattern), F.aggregate(found, begin, add, lambda x: x["spans"])).otherwise(none)


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits a character, of ``width`` consecutive ASCII characters.

    It is ``log2(width)`` less the mean of ``log2(n)`` over the window's characters, n being how
    often each occurs in it.  The counts are a string too: the character at place k says how often
    the one with code k is in the window.  Place 128 stands for what leaves a window not yet full.
    """
    weights = [n * log2(max(n, 1)) for n in range(width + 2)]
    more = F.array(*(F.lit(b - a) for a, b in zip(weights, weights[1:])))

    def steps(codes: Column) -> Column:
        return F.transform(
            codes, lambda x, i: F.struct(i.alias("at"), x.alias("enters"), F.coalesce(F.get(codes, i - width), F.lit(128)).alias("leaves"))
        )

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code + 1, F.lit(1)))

    def put(counts: Column, code: Column, n: Column) -> Column:
        return F.overlay(counts, F.char(n), code + 1, F.lit(1))

    def step(so_far: Column, x: Column) -> Column:
        counts, same = so_far["counts"], x["enters"] == x["leaves"]
        there, gone = count(counts, x["enters"]), count(counts, x["leaves"])
        change = F.get(more, there) - F.coalesce(F.get(more, gone - 1), F.lit(0.0))
        after = put(put(counts, x["leaves"], F.greatest(gone - 1, F.lit(0))), x["enters"], there + 1)
        return F.struct(
            F.when(same, counts).otherwise(after).alias("counts"),
            (so_far["total"] + F.when(same, 0.0).otherwise(change)).alias("total"),
            F.when(x["at"] >= width, F.least(so_far["least"], so_far["total"])).otherwise(so_far["least"]).alias("least"),
        )

    def entropy(last: Column) -> Column:
        return F.log2(F.lit(float(width))) - F.least(last["least"], last["total"]) / width

    begin = F.struct(
        F.repeat(F.char(F.lit(0)), F.lit(129)).alias("counts"), F.lit(0.0).alias("total"), F.lit(weights[width]).alias("least")
    )
    codes = F.transform(F.regexp_extract_all(string, F.lit(r"(?s)[\x00-\x7F]"), F.lit(0)), lambda c: F.ascii(c))
    return F.when(F.length(string) >= width, F.aggregate(_with(codes, steps), begin, step, entropy)).otherwise(F.lit(0.0))


def _parts(string: Column) -> Column:
    """A string in parts, each with the beginning of the next one."""
    blocks = F.regexp_extract_all(string, F.lit(f".{{1,{PART}}}"), F.lit(0))

    def joined(part: Column, following: Column) -> Column:
        return F.concat(part, F.coalesce(F.substring(following, 1, WINDOW - 1), F.lit("")))

    return _with(blocks, lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), joined))


def _is_random(part: Column) -> Column:
    bits = F.when(part.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
    kinds = sum(part.rlike(kind).cast("int") for kind in ("[0-9]", "[a-z]", "[A-Z]"))
    enough = F.size(F.array_distinct(F.split(part, ""))) >= F.pow(F.lit(2), bits)  # n characters have log2(n) bits at most
    return F.when((kinds > 1) & enough & ~part.rlike(ALLOWED), window_entropy(part) >= bits).otherwise(F.lit(False))


def _random(found: Column) -> Column:
    """Whether a candidate string looks random for its class of characters."""

    def measured(rest: Column) -> Column:
        # a string that is random but for a short part is measured whole, so that its window is full
        whole = (F.length(rest) * 2 > F.length(found)) & (F.length(rest) < WINDOW)
        return F.exists(_parts(F.when(whole, found).otherwise(rest)), _is_random)

    rest = F.regexp_replace(F.regexp_replace(found, ORDINARY, ""), "^[+/_=-]+|[+/_=-]+$", "")
    return F.when(found.rlike(ALLOWED_WHOLE), F.lit(False)).otherwise(_with(rest, measured))


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """Add ``column`` to ``docs``: an array of ``start``, ``kind`` (a number in ``KINDS``) and ``end``.

    Spans of different kinds may overlap.  They are sorted by start, then kind.  A
    column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    parts = []
    for kind, (pattern, group, least) in FORMS.items():
        parts.append(_spans(text, kind, pattern, lambda value, m=least: F.length(value) >= m, group))
    parts.append(_spans(text, "entropy", CANDIDATE, _random))
    return docs.withColumn(column, F.array_sort(F.concat(*parts)))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]", column: str = "secrets") -> DataFrame:
    """Replace what ``find_secrets`` found in ``text`` by ``mark`` and drop its ``column``."""

    def step(so_far: Column, span: Column) -> Column:
        apart = span["start"] >= so_far["at"]
        between = F.substring("text", so_far["at"] + 1, span["start"] - so_far["at"])
        out = F.when(apart, F.concat(so_far["out"], between, F.lit(mark))).otherwise(so_far["out"])
        return F.struct(out.alias("out"), F.greatest(so_far["at"], span["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate(
        column, begin, step, lambda x: F.concat(x["out"], F.substring("text", x["at"] + 1, F.length("text")))
    )
    return docs.withColumn("text", F.when(F.size(column) > 0, clean).otherwise(F.col("text"))).drop(column)
