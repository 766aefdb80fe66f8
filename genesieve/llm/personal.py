"""Personal data and secrets in text, found by patterns and by weak supervision.

Addresses, numbers and network names have fixed patterns; their spans are always kept. Secrets (keys, tokens,
passwords) have no fixed form. Every other string with a digit in it is therefore a candidate, on which four simple
labelers vote or abstain: known key formats, a list of telling words before it, the signs around it, and how random it
looks. Expectation-maximisation over the vote patterns of all candidates estimates how reliable each labeler is. The
resulting labels train the final classifier, which judges each candidate by its own features.

Positions count characters, with the end exclusive. Null and empty texts have no spans. Other columns are ignored."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.storage import saved
from genesieve.llm.text import id_and_text, slices

KINDS = ("email", "ip", "card", "phone", "secret")
#: About so many candidates at most are drawn, from all documents alike, to train the classifier.
TRAINING_STRINGS = 50_000
SHORTEST_SECRET = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_STRING = re.compile(r"[A-Za-z0-9_+/-]++")
_NUMBER = re.compile(r"[0-9]++")

#: Known beginnings and forms of keys.
_KEY_FORMAT = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-\w{20,}|eyJ[\w-]{20,}|(?=[0-9]*[a-f])[0-9a-f]{16,}")
#: Words that announce a secret, and words that announce a harmless number.
_TELLING = re.compile(r"(?i:password|passwd|pwd|secret|token|api.?key|auth|bearer|credential)\W*$")
_HARMLESS = re.compile(r"(?i:version|license|page|chapter|figure|isbn|section)\W*$")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")

Span = tuple[int, int, int]  # start, index in KINDS, end
SPANS = "array<struct<start:int,kind:int,end:int>>"
FOUND = f"doc_id long, base {SPANS}, candidates array<struct<start:int,end:int,votes:int,features:array<float>>>"


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, so that text without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans with a fixed pattern, by start and then kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(len, _NUMBER.findall(m[0]))) <= 15]
    return sorted(found)


def _switches(string: str) -> int:
    return sum(a.isdigit() != b.isdigit() for a, b in zip(string, string[1:]))


def labeler_votes(string: str, before: str) -> tuple[int, ...]:
    """1: a secret, -1: harmless, 0: no opinion; by format, word list, context and randomness."""
    switches = _switches(string)
    return (
        1 if _KEY_FORMAT.fullmatch(string) else -1 if len(string) < 12 else 0,
        1 if _TELLING.search(before) else -1 if _HARMLESS.search(before) else 0,
        1 if _ASSIGNED.search(before) else 0,
        1 if switches >= 4 else -1 if switches <= 1 else 0,
    )


def _features(string: str, before: str) -> list[float]:
    n = len(string)
    share = lambda chars: sum(c in chars for c in string) / n
    return [
        1.0, min(n, 40) / 20, share("0123456789"), share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share("aeiouAEIOU"), _switches(string) / n,
        share("0123456789abcdef"), float(bool(_ASSIGNED.search(before))),
    ]


def candidates(text: str, taken: list[Span]) -> list[dict]:
    """Strings with a digit, outside the spans already found, with their votes and features."""
    found, position, k = [], 0, 0
    taken = sorted((a, b) for a, _, b in taken)
    while digit := _DIGIT.search(text, position):
        start = digit.start()
        while start > position and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "_+/-")):
            start -= 1
        end = position = _STRING.match(text, start).end()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if end - start < SHORTEST_SECRET or k < len(taken) and taken[k][0] < end:
            continue
        string, before = text[start:end], text[max(0, start - 24) : start]
        code = sum((v + 1) * 3**i for i, v in enumerate(labeler_votes(string, before)))
        found.append({"start": start, "end": end, "votes": code, "features": _features(string, before)})
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in slices(batches):
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            base = pattern_spans(text or "")
            rows.append({"doc_id": doc, "base": [{"start": a, "kind": k, "end": b} for a, k, b in base], "candidates": candidates(text or "", base)})
        schema = schema or _arrow_schema()
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _arrow_schema() -> pa.Schema:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    candidate = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.int32()), ("features", pa.list_(pa.float32()))])
    return pa.schema([("doc_id", pa.int64()), ("base", pa.list_(span)), ("candidates", pa.list_(candidate))])


def secret_probabilities(pattern_counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Probability of a secret for each pattern of votes, by expectation-maximisation.

    Each labeler has its own rates of voting either way on secrets and on harmless strings. They start from the belief
    that a vote is right four times in five, which also weighs as ten observations of each kind throughout."""
    codes = np.array(sorted(pattern_counts), int)
    if not len(codes):
        return {}
    votes = codes[:, None] // 3 ** np.arange(4) % 3  # 0: harmless, 1: abstains, 2: secret
    seen = np.eye(3)[votes]
    count = np.array([pattern_counts[c] for c in codes], float)
    belief = np.array([[0.5, 0.3, 0.2], [0.125, 0.3, 0.575]])
    rates, share = np.repeat(belief[:, None], 4, 1), 0.5
    for _ in range(rounds):
        log = np.einsum("plv,clv->pc", seen, np.log(rates)) + np.log([1 - share, share])
        secret = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -40, 40)))
        weight = np.stack([1 - secret, secret]) * count
        rates = np.einsum("cp,plv->clv", weight, seen) + 10 * belief[:, None]
        rates /= rates.sum(2, keepdims=True)
        share = (weight[1].sum() + 5) / (count.sum() + 10)
    return dict(zip(codes.tolist(), secret.tolist()))


def train_classifier(features: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression on probabilities in place of labels."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -40, 40)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * len(target) ** 0.5 * np.eye(len(weights))
        step = np.linalg.solve(curvature, features.T @ (target - p) - 0.01 * len(target) ** 0.5 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _classify(weights: list[float]) -> F.Column:
    """Candidates that the classifier takes for secrets, as spans."""
    score = lambda c: F.aggregate(
        F.zip_with(c["features"], F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x
    )
    span = lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), c["end"].alias("end"))
    return F.transform(F.filter("candidates", lambda c: score(c) > 0), span)


def _secret_weights(found: DataFrame) -> list[float] | None:
    """The classifier, trained on candidates of all documents; None if there are none."""
    strings = found.where(F.size("candidates") > 0)
    counts = {r["votes"]: r["n"] for r in strings.select(F.explode("candidates.votes").alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    secret = secret_probabilities(counts)
    share = min(1.0, TRAINING_STRINGS / sum(counts.values()))
    every = strings.select("doc_id", F.inline("candidates"))
    drawn = F.pmod(F.xxhash64("doc_id", "start", F.lit(4)), F.lit(1_000_003)) / 1_000_003 <= share
    rows = every.where(drawn).collect() or every.limit(1).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["start"]))
    return train_classifier(np.array([r["features"] for r in rows], float), np.array([secret[r["votes"]] for r in rows])).tolist()


def _found(docs: DataFrame) -> DataFrame:
    return saved(id_and_text(docs).mapInArrow(_find, FOUND), "personal_candidates")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per document: the spans with a fixed pattern (``base``) and all spans, each sorted by start and kind."""
    found = _found(docs)
    weights = _secret_weights(found)
    spans = F.col("base") if weights is None else F.array_sort(F.concat("base", _classify(weights)))
    return found.select("doc_id", "base", spans.alias("spans"))


def all_spans(text: str, weights: list[float] | None) -> list[Span]:
    """The spans that ``personal_spans`` gives for one text."""
    base = pattern_spans(text)
    if weights is None or not (strings := candidates(text, base)):
        return base
    # the same numbers, added in the same order, as in the stored candidates
    parts = np.array([c["features"] for c in strings], np.float32).astype(float) * weights
    scores = np.add.accumulate(parts, axis=1)[:, -1]
    return sorted(base + [(c["start"], KINDS.index("secret"), c["end"]) for c, score in zip(strings, scores) if score > 0])


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind. Spans may overlap; what an earlier one covers is not written again."""
    parts, at = [], 0
    for start, kind, end in spans:
        parts.append(text[at:start])
        if end > at:
            parts.append(f"[{KINDS[kind].upper()}]")
            at = end
    return "".join(parts) + text[at:]


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in square brackets; all other columns stay.

    Once the classifier is trained, the spans of a text are found again where the text is. That costs less than to send
    all texts to their stored spans."""
    weights = _secret_weights(_found(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t and mask(t, all_spans(t, weights)) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, docs.schema)


def _listed(spans: str) -> F.Column:
    name = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
