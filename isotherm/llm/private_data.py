"""Personal data in texts: fixed formats, and identifiers learnt from their contexts.

E-mail addresses, IP addresses, card and phone numbers are found by format. These
are seeds, and so are long hexadecimal strings, which are secrets where texts
announce them as such. The word before a seed, with the signs between them, is a
pattern: ``token=`` or ``mailto:``. A pattern is trusted when nearly all identifiers
that follow it are of one kind; what else follows a trusted pattern becomes an
identifier of that kind, which may in turn make further patterns trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.arrow import with_batch_columns
from isotherm.operators.joins import measured
from isotherm.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Secrets have no format of their own: a hexadecimal string may as well be a check sum. Only patterns reveal them.
ALL_KINDS = (*KINDS, "secret")
SECRET = ALL_KINDS.index("secret")
SECRET_SEED = re.compile(r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}", re.IGNORECASE)
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an at sign, from its first letter on; in name=value and name:value, the value.
IDENTIFIER = re.compile(r"(?:(?<!\S)|(?<=[=:]))[^\s0-9@=:]*+[0-9@]\S*+")
MARKS = "\"'.,;:!?()[]{}<>"
LEAST_LETTERS = 6
QUOTES = str.maketrans("", "", "\"'`")

# A pattern is trusted when this share of its identifiers is of one kind, and it has enough of them.
LEAST_SHARE = 0.8
LEAST_SEEDS = 5
# More trusted patterns than this stay in a table that texts are joined to.
MAX_SHARED_PATTERNS = 20_000

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Only text before an at sign is looked at, so long texts take linear time."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL_PART)))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def format_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all data with a fixed format, kinds as numbers of ``KINDS``, in order."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match.group())) <= 15:
                spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def other_identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Words that look like identifiers and share no letter with ``known`` spans."""
    taken = iter(sorted((start, end) for start, _, end in known))
    start, end = next(taken, (len(text), len(text)))
    reach = 0
    for match in IDENTIFIER.finditer(text):
        word = match.group()
        first = match.start() + len(word) - len(word.lstrip(MARKS))
        last = match.end() - (len(word) - len(word.rstrip(MARKS)))
        while start < last:
            reach = max(reach, end)
            start, end = next(taken, (len(text), len(text)))
        if last - first >= LEAST_LETTERS and first >= reach:
            yield first, last


def pattern_before(text: str, start: int) -> str:
    """The word before a place and the signs after it, in lower case, without white space and quotes; empty without a word."""
    end = start
    while end and not text[end - 1].isalnum():
        end -= 1
    begin = end
    while begin and text[begin - 1].isalnum():
        begin -= 1
    return "".join(text[begin:start].lower().translate(QUOTES).split()) if begin < end else ""


def learn_patterns(docs: DataFrame, text_col: str = "text") -> dict[str, int] | DataFrame:
    """Trusted patterns and the kind each one announces, from all texts.

    More than ``MAX_SHARED_PATTERNS`` are a stored table of ``pattern`` and ``announced``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, int, int | None]] = []
            for value in batch.column(0):
                text = value.as_py()
                seeds = format_spans(text)
                found: list[tuple[int, int | None, int]] = [*seeds]
                for start, end in other_identifiers(text, seeds):
                    found.append((start, SECRET if SECRET_SEED.fullmatch(text, start, end) else None, end))
                for start, kind, end in found:
                    if pattern := pattern_before(text, start):
                        instance = xxhash.xxh3_64_intdigest(text[start:end].encode()) >> 1
                        rows.append((pattern, instance, kind))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int32()), strict=True)],
                    names=["pattern", "instance", "kind"],
                )

    met = docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(run, "pattern string, instance long, kind int")
    graph = cut_lineage(met.groupBy("pattern", "instance").agg(F.min("kind").alias("kind")))
    n_trusted = 0
    while True:
        counts = [F.count_if(F.col("kind") == k).alias(name) for k, name in enumerate(ALL_KINDS)]
        scores = graph.groupBy("pattern").agg(F.count("*").alias("n"), *counts).withColumn("most", F.greatest(*ALL_KINDS))
        good = scores.where((F.col("most") >= LEAST_SEEDS) & (F.col("most") >= LEAST_SHARE * F.col("n")))
        announced = (F.array_position(F.array(*ALL_KINDS), F.col("most")) - 1).cast("int").alias("announced")
        trusted = measured(good.select("pattern", announced))
        n_found = trusted.count()
        # Identifiers only ever become known, so a trusted pattern stays trusted.
        if n_found <= n_trusted:
            return trusted if n_found > MAX_SHARED_PATTERNS else {row["pattern"]: row["announced"] for row in trusted.collect()}
        n_trusted = n_found
        # What follows a trusted pattern is known from now on, wherever else it stands.
        new = graph.where("kind is null").join(trusted, "pattern").groupBy("instance").agg(F.min("announced").alias("learnt"))
        graph = cut_lineage(
            graph.join(new, "instance", "left").select("pattern", "instance", F.coalesce("kind", "learnt").alias("kind"))
        )


def find_private_data(docs: DataFrame, patterns: dict[str, int] | DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``format_spans`` and ``learnt_spans``: arrays of kind, start and end (code points, end exclusive).

    Format spans follow fixed formats alone. Learnt spans are further identifiers
    that follow a trusted pattern; they never overlap a format span. NULL and empty
    texts have none. Existing columns with these names are replaced.
    """
    if isinstance(patterns, DataFrame):
        return _find_by_join(docs, patterns, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def start():
        known = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            fixed, learnt = [], []
            for value in texts:
                text = value.as_py() or ""
                spans = format_spans(text)
                more = []
                if known:
                    for first, last in other_identifiers(text, spans):
                        kind = known.get(pattern_before(text, first))
                        if kind is not None:
                            more.append((first, kind, last))
                for column, found in ((fixed, spans), (learnt, more)):
                    column.append([{"kind": ALL_KINDS[kind], "start": a, "end": b} for a, kind, b in found])
            return [pa.array(fixed, SPAN_ARROW), pa.array(learnt, SPAN_ARROW)]

        return compute

    fields = [T.StructField("format_spans", SPAN_TYPE), T.StructField("learnt_spans", SPAN_TYPE)]
    return with_batch_columns(docs, [text_col], fields, start)


def _find_by_join(docs: DataFrame, patterns: DataFrame, text_col: str) -> DataFrame:
    """``find_private_data`` with a table of patterns, which the identifiers of each text are joined to.

    Equal texts have equal spans, so a digest stands for the text; texts move only if the caller keeps their column.
    """

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            fixed, others, digests = [], [], []
            for value in texts:
                text = value.as_py() or ""
                spans = format_spans(text)
                found = ((pattern_before(text, a), a, b) for a, b in other_identifiers(text, spans))
                fixed.append([{"kind": ALL_KINDS[kind], "start": a, "end": b} for a, kind, b in spans])
                others.append([{"pattern": pattern, "start": a, "end": b} for pattern, a, b in found if pattern])
                digests.append(xxhash.xxh3_128_digest(text.encode()))
            candidates = pa.struct([("pattern", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            return [pa.array(fixed, SPAN_ARROW), pa.array(others, pa.list_(candidates)), pa.array(digests, pa.binary())]

        return compute

    fields = [
        T.StructField("format_spans", SPAN_TYPE),
        T.StructField("_others", T.ArrayType(T.StructType.fromDDL("pattern string, start long, end long"))),
        T.StructField("_digest", T.BinaryType()),
    ]
    spotted = with_batch_columns(docs.drop("learnt_spans"), [text_col], fields, start)
    others = spotted.select("_digest", F.inline("_others")).join(patterns, "pattern")
    kind = F.element_at(F.array(*map(F.lit, ALL_KINDS)), F.col("announced") + 1).alias("kind")
    # Copies of a text find the same spans again.
    found = others.groupBy("_digest").agg(F.array_sort(F.collect_set(F.struct("start", kind, "end"))).alias("_found"))
    spans = F.transform(F.coalesce("_found", F.array()), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    joined = spotted.join(found, "_digest", "left").withColumn("learnt_spans", spans.cast(SPAN_TYPE))
    return joined.drop("_digest", "_others", "_found")


SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPAN_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas, by start and then kind."""
    order = F.array(*map(F.lit, ALL_KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
