"""Find personal data by labelers that vote on candidate spans.

Strict patterns find e-mail and IP addresses, card numbers with a valid check
digit and international phone numbers; these spans always stand. Looser
patterns propose further candidates of the same kinds (national phone numbers,
spelled-out addresses, card numbers written in other ways). On every
candidate, labelers vote for, against or not at all: a form check, a
gazetteer of cue words, and the words around it. Expectation-maximisation over
the corpus-wide counts of vote patterns estimates how reliable each labeler
is, and a logistic span classifier is trained on the resulting probabilities.
Loose candidates that it accepts are added to the strict spans.

Defined cases: a null text has no spans; offsets count code points of the
whole text, end exclusive; a loose candidate that touches a strict span is
dropped; repeated rows are searched alike; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import read_documents, stored
from leadlens.llm.tokenizing import slices

KINDS = ("email", "ip", "card", "phone")
#: Words that announce a kind of personal data, in the corpus languages.
CUES = {
    0: r"e-?mail|mail|correo|courriel|contact|kontakt|contacto|schreib|write to",
    1: r"\bip\b|host|server|client|login",
    2: r"card|karte|carte|tarjeta|visa|mastercard|credit|kredit",
    3: r"phone|tel\b|tel[.:]|call|mobile|fax|telefon|téléphone|teléfono|móvil|handy",
}
_CUES = {k: re.compile(v, re.I) for k, v in CUES.items()}
AROUND = 40
ACCEPT = 0.5
STEPS = 50

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms, each with the kind that it proposes.
_LOOSE = (
    (0, re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{2,63}){1,4}")),
    (3, re.compile(r"(?<![0-9A-Za-z.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])")),
    (3, re.compile(r"(?<![0-9A-Za-z.+-])00[1-9][0-9]{0,2}[ -][0-9](?:[ -]?[0-9]){6,11}(?![0-9A-Za-z-])")),
    (2, re.compile(r"(?<![0-9A-Za-z.+-])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9A-Za-z-])")),
)


def check_digit_ok(digits: str) -> bool:
    """Luhn check: doubling every second digit from the right, the digit sum is a multiple of ten."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; each `@` is looked at once, so long words cost no backtracking."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            free = host.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span that the strict patterns find, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and check_digit_ok(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def labeler_votes(text: str, start: int, kind: int, end: int) -> tuple[int, int, int]:
    """Votes of the form check, the cue words and the surroundings: 1 for, 0 against, -1 none."""
    span = text[start:end]
    digits = re.sub(r"[^0-9]", "", span)
    form = {0: 1, 1: 1, 2: int(bool(digits) and check_digit_ok(digits)), 3: int(len(set(digits)) > 2)}[kind]
    before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
    cue = 1 if _CUES[kind].search(before) else -1
    near = before[-12:] + after[:12]
    crowded = sum(c.isdigit() for c in near) > 6 or any(c in "=<>{}#$%&*" for c in near)
    return form, cue, 0 if crowded else -1


def _pattern(votes: tuple[int, int, int], kind: int) -> int:
    code = kind
    for v in votes:
        code = code * 3 + v + 1
    return code


def _votes(pattern: int) -> tuple[int, int, int]:
    return tuple(pattern // 3 ** p % 3 - 1 for p in (2, 1, 0))


def _spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, pattern); strict spans carry -1 - pattern, loose ones the vote pattern."""
    strict = strict_spans(text)
    out = [(s, k, e, -1 - _pattern(labeler_votes(text, s, k, e), k)) for s, k, e in strict]
    taken = [(s, e) for s, _, e in strict]
    for kind, form in _LOOSE:
        for m in form.finditer(text):
            s, e = m.span()
            if all(e <= a or b <= s for a, b in taken):
                taken.append((s, e))
                out.append((s, kind, e, _pattern(labeler_votes(text, s, kind, e), kind)))
    return sorted(out)


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("pattern", pa.int32())])
SPAN_TYPE = "array<struct<start:int,kind:int,end:int,pattern:int>>"


def _find(keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [[dict(zip(("start", "kind", "end", "pattern"), s)) for s in _spans(t)] if t else []
                         for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(spans, pa.list_(_SPAN))], [*keep, "found"])
    return run


def accepted_patterns(counts: dict[int, int]) -> list[int]:
    """Vote patterns whose loose candidates are personal data, from corpus-wide pattern counts.

    Strict spans (negative codes) are known to be right and anchor the
    estimate. The classifier's inputs are the votes and the kind, so its whole
    training set is the table of patterns.
    """
    if not any(p >= 0 for p in counts):
        return []
    patterns = sorted(counts)
    known = np.array([p < 0 for p in patterns])
    votes = np.array([_votes(p if p >= 0 else -1 - p) for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    good = np.where(known, 1.0, 0.5)
    for _ in range(STEPS):  # reliabilities and probabilities in turn
        prior = np.clip((n * good)[~known].sum() / n[~known].sum(), 0.05, 0.95)
        odds = np.full(len(n), math.log(prior / (1 - prior)))
        for j in range(votes.shape[1]):
            for v in (-1, 0, 1):
                hit = votes[:, j] == v
                for_it = ((n * good)[hit].sum() + 1) / ((n * good).sum() + 3)
                against = ((n * (1 - good))[hit].sum() + (3 if v == 0 else 1)) / ((n * (1 - good)).sum() + 5)
                odds[hit] += math.log(for_it / against)
        good = np.where(known, 1.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    kinds = np.array([(p if p >= 0 else -1 - p) // 27 for p in patterns])
    x = np.column_stack([np.ones(len(n)), votes == 1, votes == 0, kinds[:, None] == np.arange(4)]).astype(float)
    w, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(STEPS):  # Newton steps of ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (good - p)) - 1e-3 * w
        w = w + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    p = 1 / (1 + np.exp(-(x @ w)))
    return [code for code, q in zip(patterns, p) if code >= 0 and q >= ACCEPT]


def _pass_through(docs: DataFrame) -> tuple[DataFrame, list[str], str]:
    """Columns under plain names, so that any input names can pass through Arrow; the text is called `text`."""
    rows = docs.toDF(*["text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)])
    keep = [c for c in rows.columns if c != "text"]
    return rows, keep, "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in keep)


def _accepted(spans: DataFrame) -> list[int]:
    """Accepted vote patterns, from a column `found` of spans."""
    counts = spans.select(F.explode("found.pattern").alias("p")).groupBy("p").count().collect()
    return accepted_patterns({r["p"]: r["count"] for r in counts})


def find_spans(docs: DataFrame) -> DataFrame:
    """`docs` without its text, with `found`: all spans by start, strict ones with a negative pattern."""
    rows, keep, schema = _pass_through(docs)
    found = stored(rows.mapInArrow(_find(keep), f"{schema}found {SPAN_TYPE}"), "spans")
    accepted = F.array(*[F.lit(p) for p in _accepted(found)]).cast("array<int>")
    chosen = F.filter("found", lambda s: (s["pattern"] < 0) | F.array_contains(accepted, s["pattern"]))
    return found.withColumn("found", chosen).toDF(*[c for c in docs.columns if c != "text"], "found")


def _mask(accepted: frozenset[int]):
    def clean(text: str | None) -> str | None:
        out, free = [], 0
        for start, kind, end, pattern in _spans(text) if text else ():
            if (pattern < 0 or pattern in accepted) and end > free:
                out += [text[free:start], f"[{KINDS[kind]}]"] if start >= free else []
                free = end
        return "".join(out) + text[free:] if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "text", pa.array([clean(t) for t in part.column("text").to_pylist()], pa.string()))
    return run


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every found span replaced by its kind in brackets; all else stays as it is."""
    rows, _, _ = _pass_through(docs)
    accepted = frozenset(_accepted(rows.select("text").mapInArrow(_find([]), f"found {SPAN_TYPE}")))
    return rows.mapInArrow(_mask(accepted), rows.schema).toDF(*docs.columns)


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined in order."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    rows = find_spans(read_documents(spark, base_dir).select("doc_id", "text"))
    strict = F.filter("found", lambda s: s["pattern"] < 0)
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(span_text(strict), 256).alias("base_sha256"),
                       span_text(F.col("found")).alias("spans"))
