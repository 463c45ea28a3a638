"""Secrets in texts: known formats, and strings that look random.

Known formats are found by patterns. A Markov model of characters then compares
every other long string with two sources: secrets and ordinary identifiers. The
log-likelihood ratio of its character pairs tells which one it rather comes from.
The model learns from made samples of both sources and from the texts' own strings.

All steps are Spark SQL functions. Positions count code points. A null text is
empty and holds no secrets.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm import secret_samples

# Kinds of secrets in the order in which spans of one start are listed: pattern, group that holds the secret, and
# the least length of that group.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = [*FORMATS, RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Words of at least four letters, each with a capital or a short number at most, joined by case or by signs.
ORDINARY = "^[/_=-]*+([A-Z]?+[a-z]{4,}+[0-9]{0,4}+[/_=-]*+)++$"
# Mean log-likelihood ratio of a character pair from which a string counts as random.
THRESHOLD = 0.5

SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: int, good=None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern whose group passes ``good``, with their places."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast(SPANS)

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = (start + F.length(x["match"])).cast("int")
        span = F.array(F.struct(start.cast("int").alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        is_match = x["match"].isNotNull() & (good(x["value"]) if good else F.lit(True))
        return F.struct(F.coalesce(end, start).cast("int").alias("at"),
                        F.concat(done["spans"], F.when(is_match, span.cast(SPANS)).otherwise(none)).alias("spans"))

    empty = F.struct(F.lit(0).cast("int").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, empty, add)["spans"]).otherwise(none)


def format_spans(text: Column) -> Column:
    """Spans of the known formats, by start and then kind."""
    return F.array_sort(F.concat(*(
        spans(text, pattern, kind, lambda v, least=least: F.length(v) >= least, group)
        for kind, (pattern, group, least) in enumerate(FORMATS.values()))))


def _pairs(string: Column) -> Column:
    """The places in the model of a string's character pairs."""
    code = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return F.zip_with(F.slice(code, 1, F.greatest(F.size(code) - 1, F.lit(0))),
                      F.slice(code, 2, F.greatest(F.size(code) - 1, F.lit(0))), lambda a, b: a * len(ALPHABET) + b)


def train(labelled: DataFrame, string_column: str = "string", label_column: str = "secret") -> list[float]:
    """Log-likelihood ratio of each character pair, secrets against ordinary strings.

    Counts all rows in Spark; only the counts of the alphabet's pairs reach the
    driver. Made samples of many kinds are added, and the rows weigh as much as
    those at most: texts often hold one kind of secret only. A pair is judged
    given its first character, with one added to every count.
    """
    n = len(ALPHABET)
    counts = {}
    for label, strings in ((True, secret_samples.secrets()), (False, secret_samples.identifiers())):
        counts[label] = [1.0] * n * n
        for string in strings:
            code = [ALPHABET.index(c) for c in string]
            for a, b in pairwise(code):
                counts[label][a * n + b] += 1
    pairs = labelled.select(F.col(label_column).alias("secret"), F.explode(_pairs(F.col(string_column))).alias("pair"))
    rows = pairs.where("secret IS NOT NULL AND pair >= 0").groupBy("secret", "pair").count().collect()
    for label, made in counts.items():
        own = [(r["pair"], r["count"]) for r in rows if r["secret"] == label]
        weight = min(1.0, sum(made) / max(1, sum(k for _, k in own)))
        for pair, k in own:
            made[pair] += weight * k
    total = {label: [sum(c[i * n:(i + 1) * n]) for i in range(n)] for label, c in counts.items()}
    return [math.log(counts[True][i] / total[True][i // n]) - math.log(counts[False][i] / total[False][i // n])
            for i in range(n * n)]


def labelled_strings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Samples for training, from all texts: values of known formats, and long strings made of words."""
    text = F.col(text_column)
    assign, group, least = FORMATS["assign"]
    values = F.when(text.rlike(assign), F.filter(F.regexp_extract_all(text, F.lit(assign), F.lit(group)),
                                                 lambda v: F.length(v) >= least))
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    known = f"^({FORMATS['access'][0]}|{FORMATS['hex'][0]})$"
    either = F.concat(
        F.transform(F.coalesce(values, F.array().cast("array<string>")),
                    lambda s: F.struct(s.alias("string"), F.lit(True).alias("secret"))),
        F.transform(strings, lambda s: F.struct(
            s.alias("string"), F.when(s.rlike(known), True).when(s.rlike(ORDINARY), False).alias("secret"))))
    return docs.select(F.explode(either).alias("x")).select("x.string", "x.secret").where("secret IS NOT NULL")


def looks_random(string: Column, model: list[float]) -> Column:
    """Whether a string's characters follow one another as in secrets rather than as in words."""
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in model)), ",").cast("array<double>")
    pairs = _pairs(string)
    ratio = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.coalesce(F.get(table, p), F.lit(0.0)))
    return ratio > THRESHOLD * F.size(pairs)


def all_spans(text: Column, formats: Column, model: list[float]) -> Column:
    """The spans of known formats and of strings that look random; those that overlap a known one are not listed again."""
    random = spans(text, CANDIDATE, KINDS.index(RANDOM), lambda s: looks_random(s, model))
    fresh = F.filter(random, lambda r: ~F.exists(formats, lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    return F.array_sort(F.concat(formats, fresh))


def find_secrets(docs: DataFrame, model: list[float], text_column: str = "text") -> DataFrame:
    """Add ``formats``, the spans of known formats, and ``secrets``, those and the strings that look random.

    Spans are structs of start, kind (a place in KINDS) and end, in code points
    with the end exclusive. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.select(*(c for c in docs.columns if c.lower() not in ("formats", "secrets")),
                        format_spans(text).alias("formats"))
            .withColumn("secrets", all_spans(text, F.col("formats"), model)))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by a mark; spans that overlap become one."""
    start = F.struct(F.lit(0).cast("int").alias("at"), F.lit("").alias("text"))
    done = F.aggregate(found, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(
            done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
        .otherwise(done["text"]).alias("text")))
    return F.when(F.size(found) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, model: list[float], text_column: str = "text",
                 length_column: str = "n_chars") -> DataFrame:
    """The same rows and columns with secrets masked in their texts, and the lengths of those texts brought up to date."""
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    text = F.coalesce(columns[text_column], F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("formats", format_spans(text))
    rows = rows.withColumn("secrets", all_spans(text, F.col("formats"), model))
    new = {text_column: redact(columns[text_column], F.col("secrets"))}
    if length_column in columns:
        kind = docs.schema[length_column].dataType
        new[length_column] = F.when(F.size("secrets") > 0, F.length(new[text_column]).cast(kind)).otherwise(
            columns[length_column])
    return rows.select(*((new.get(c, old)).alias(c) for c, old in columns.items()))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
