"""Personal data in texts: fixed patterns, and spans that labelers with learned reliabilities agree on.

Emails, IP addresses, card and phone numbers that pass their checks are always
found.  Other candidates (long numbers, assigned strings) are judged by weak
supervision: regular expressions, word lists and the context vote for or
against each one, expectation-maximisation over all votes of the corpus
estimates how reliable each labeler is, and a logistic classifier learns from
the resulting labels which spans are personal data.  All features are discrete,
so spans with the same features share one signature: the corpus is summed up by
counts of signatures, and the classifier is a list of accepted ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, signature: string>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

NUMBER = re.compile(r"(?<![0-9A-Za-z.,/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,30}(?![0-9A-Za-z])")
SECRET_CHARS = 16
ASSIGNED = re.compile(rf"[=:][ ]?[\"']?([A-Za-z0-9_/+.~-]{{{SECRET_CHARS},}})")

# Words before a span that tell what it is.
PERSONAL_WORDS = frozenset("""phone tel telephone mobile cell call fax contact whatsapp card visa mastercard amex account iban passport ssn
social security licence license token password passwd pwd secret key apikey credential credentials auth bearer""".split())
OTHER_WORDS = frozenset("""isbn issn doi version page pages year figure fig table chapter section price order item total population
sha commit checksum hash http https www file path""".split())
WORD = re.compile(r"[A-Za-z]+")
SHAPES = {
    "local_phone": re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"),
    "social_security": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "long_number": re.compile(r"(?:[0-9][ -]?){12,18}[0-9]"),
    "random_string": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/-]{20,}"),
}
DATE = re.compile(r"[12][0-9]{3}[ .-][01]?[0-9][ .-][0-3]?[0-9].*|[0-3]?[0-9][ .-][01]?[0-9][ .-][12][0-9]{3}")
# Reliabilities that expectation-maximisation starts from: chance of a right vote.
FIRST_GUESS = 0.8


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """The spans of each fixed pattern in order; matches that fail their check are dropped."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
    if DIGIT.search(text):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
                yield "ip", match.start(), match.end()
        for match in CARD.finditer(text):
            digits = match.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                yield "card", match.start(), match.end()
        for match in PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(map(str.isdigit, match.group())) <= 15:
                yield "phone", match.start(), match.end()


def votes(text: str, start: int, end: int, near_base: bool) -> list[int]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 for no opinion."""
    span, before = text[start:end], {w.lower() for w in WORD.findall(text[max(0, start - 30):start])}
    return [
        int(any(shape.fullmatch(span) for shape in SHAPES.values())),
        -int(bool(DATE.fullmatch(span))),
        int(bool(before & PERSONAL_WORDS)) - int(bool(before & OTHER_WORDS)),
        int(near_base),
        -int(len(set(span)) < 4 or text[max(0, start - 1):start] in ("/", "#", "$", "€", "£")),
        int(text[max(0, start - 1):start] in ("\"", "'") or text[end:end + 1] in ("\"", "'")),
    ]


def _mostly_outside(taken: list[tuple[int, int]], starts: list[int], ends: list[int], start: int, end: int) -> bool:
    """Whether base spans lie only within a string and leave enough of it for a secret, as chance digits in a long key do."""
    j, k = np.searchsorted(starts, [start, end]).tolist()
    return not (j and ends[j - 1] > start) and ends[k - 1] <= end and end - start - sum(b - a for a, b in taken[j:k]) >= SECRET_CHARS


def find_spans(text: str | None) -> list[dict]:
    """Base spans, whose signature is null, and candidates with their kind, votes and length class as signature."""
    if not text:
        return []
    base = sorted(base_spans(text), key=lambda s: (BASE_KINDS.index(s[0]), s[1]))
    found = [{"kind": kind, "start": start, "end": end, "signature": None} for kind, start, end in base]
    taken = sorted((start, end) for _, start, end in base)
    starts = [start for start, _ in taken]
    ends = np.maximum.accumulate([end for _, end in taken]).tolist() if taken else []
    candidates = [("secret", *m.span(1)) for m in ASSIGNED.finditer(text)]
    if DIGIT.search(text):
        candidates += [("number", *m.span()) for m in NUMBER.finditer(text)]
    last = {"secret": -1, "number": -1}
    for kind, start, end in sorted(candidates, key=lambda c: c[1]):
        k = int(np.searchsorted(starts, end))
        if (k and ends[k - 1] > start and not (kind == "secret" and _mostly_outside(taken, starts, ends, start, end))) or start < max(last.values()):
            continue
        last[kind] = end
        near = bool((k and start - ends[k - 1] < 80) or (k < len(starts) and starts[k] - end < 80))
        vote = votes(text, start, end, near)
        found.append({"kind": kind, "start": start, "end": end, "signature": f"{kind} {min((end - start) // 8, 5)} {' '.join(map(str, vote))}"})
    return found


def accepted_signatures(counts: list[tuple[str, int]], threshold: float = 0.5, rounds: int = 50) -> list[str]:
    """Signatures of personal data, learned from how often each signature occurs."""
    if not counts:
        return []
    fields = [signature.split(" ") for signature, _ in counts]
    weight = np.array([count for _, count in counts], dtype=float)
    vote = np.array([[int(v) for v in f[2:]] for f in fields])
    right, prior = np.full(vote.shape[1], FIRST_GUESS), 0.5
    for _ in range(rounds):
        odds = vote @ np.log(right / (1 - right)) + np.log(prior / (1 - prior))
        personal = 1 / (1 + np.exp(-odds))
        agree = np.where(vote > 0, personal[:, None], 1 - personal[:, None]) * (vote != 0) * weight[:, None]
        # One imagined right and wrong vote in ten keeps labelers that rarely vote near the first guess.
        right = np.clip((agree.sum(axis=0) + 10 * FIRST_GUESS) / (((vote != 0) * weight[:, None]).sum(axis=0) + 10), 0.55, 0.99)
        prior = float(np.clip((personal * weight).sum() / weight.sum(), 0.05, 0.95))
    kinds = sorted({(f[0], f[1]) for f in fields})
    x = np.concatenate([vote > 0, vote < 0, np.array([[(f[0], f[1]) == k for k in kinds] for f in fields])], axis=1).astype(float)
    theta, bias, share = np.zeros(x.shape[1]), 0.0, weight / weight.sum()
    for _ in range(2000):
        gap = (personal - 1 / (1 + np.exp(-(x @ theta + bias)))) * share
        theta, bias = theta + 2 * (x.T @ gap - 1e-4 * theta), bias + 2 * gap.sum()
    return [signature for (signature, _), odds in zip(counts, x @ theta + bias) if odds > np.log(threshold / (1 - threshold))]


def with_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with the base spans and candidates of each whole text; null and empty texts have none."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(t) for t in texts], dtype=object)

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def personal_spans(found: DataFrame, spans_col: str = "spans") -> DataFrame:
    """``found`` with only base spans and candidates that the classifier accepts.

    The classifier learns from all rows: their signatures are counted on the
    executors, and the counts of the few hundred possible ones reach the driver.
    """
    counted = found.select(F.explode(spans_col).alias("s")).filter("s.signature IS NOT NULL").groupBy("s.signature").count()
    accepted = accepted_signatures(sorted((r[0], r[1]) for r in counted.collect()))
    keep = F.array(*map(F.lit, accepted)).cast("array<string>")
    return found.withColumn(spans_col, F.filter(spans_col, lambda s: s["signature"].isNull() | F.array_contains(keep, s["signature"])))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` without ``spans_col``, each span in the text replaced by its kind, as in ``<EMAIL>``; overlapping spans by one."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, masked(text_col, spans_col)).otherwise(F.col(text_col))).drop(spans_col)


def _masked(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
