"""Personal data in texts: patterns first, then a skip-chain random field.

Patterns find well-formed email addresses, IP addresses, card and phone
numbers. A text often repeats such data in a form that no pattern accepts: a
phone number without its prefix, an address in capitals or without its domain's
ending. In the random field every token that may be personal data has a label;
neighbouring tokens share a potential, and so do distant tokens that repeat or
resemble each other. Loopy message passing carries the labels of the pattern
matches over these links, so that one text labels one datum consistently. A
token whose shape is that of personal data gets its label without any match.

The potentials are trained factor by factor, from how often labels and shapes,
neighbours and similar tokens go together in a bounded sample of texts.
"""

from __future__ import annotations

import hashlib
import json
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone"]
# An address begins where its run of digits does; trying every digit of a long run would take quadratic time.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Email addresses are found outwards from each @, in linear time.
_NAME_CHARS = f"{string.ascii_letters}{string.digits}._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Texts that train the potentials: those with the smallest key hashes that hold a digit or an @.
SAMPLE_TEXTS = 5_000
ROUNDS, CERTAIN = 8, 0.5

_ANY = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
# Numbers are often written in groups; none is longer than a card's.
_GROUP, _GAP = re.compile(r"\+?[0-9][0-9()-]{0,9}"), re.compile(r"\)? \(?")
_COUNTRY = re.compile(r"^\+[0-9]{1,3}[ ()-]+")
NUMBER_DIGITS = 19
_EDGES = "\"'.,;:!?()[]{}<>*#$%&|"
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]  # start, end, kind


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _holds(kind: str, match: str) -> bool:
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in match.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = _digits(match)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses: a name, an @ and a domain of two or more parts."""
    free = 0  # where a name may begin
    at = text.find("@")
    while at >= 0:
        name = at - free - len(text[free:at].rstrip(_NAME_CHARS))
        domain = _DOMAIN.match(text, at) if name else None
        if domain:
            yield at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Pattern matches by start, then kind; matches of one kind don't overlap."""
    if not _ANY.search(text):
        return []
    found = [(start, end, KINDS.index("email")) for start, end in _emails(text)]
    for kind, pattern in PATTERNS.items():
        if kind != "phone" or "+" in text:
            found += [(m.start(), m.end(), KINDS.index(kind)) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _joined(text: str, groups: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Neighbouring digit groups as numbers; a + or an area code in brackets begins a new one."""
    number: list[int] = []
    for start, end in groups:
        code = number and _COUNTRY.match(text[number[0] : start])
        begins = text[start] == "+" or text[start - 1 : start] == "(" and not code
        if number and (begins or len(_digits(text[number[0] : end])) > NUMBER_DIGITS):
            yield number[0], number[1]
            number = []
        number = [number[0] if number else start, end]
    if number:
        yield number[0], number[1]


def _numbers(text: str, groups: list[tuple[int, int]], known: dict[str, str]) -> Iterator[tuple[int, int]]:
    """Numbers in a run of digit groups, where repeats of ``known`` ones stand alone.

    ``known`` has numbers by their last seven digits.
    """
    rest: list[tuple[int, int]] = []
    for start, end in groups:
        rest.append((start, end))
        whole = known.get(_digits(text[rest[-7:][0][0] : end])[-7:])
        if whole is None:
            continue
        first = len(rest) - 1
        while first:
            digits = _digits(text[rest[first - 1][0] : end])
            if len(_digits(text[rest[first][0] : end])) >= 7 and not whole.endswith(digits.lstrip("0")):
                break
            first -= 1
        yield from _joined(text, rest[:first])
        yield rest[first][0], end
        rest = []
    yield from _joined(text, rest)


def _tokens(text: str, spans: list[Span]) -> tuple[list[tuple[int, int]], list[int]]:
    """Tokens that may be personal data and their labels: 0 none, else kind + 1.

    A pattern match is one token, and so is a number written in groups.
    """
    tokens, labels, at = [], [], 0
    known = {d[-7:]: d for s, e, k in spans if KINDS[k] in ("card", "phone") for d in [_digits(text[s:e])]}
    groups: list[tuple[int, int]] = []
    last = None

    def close() -> None:
        found = [(s - (text[s - 1 : s] == "(" and ")" in text[s:e]), e) for s, e in _numbers(text, groups, known)]
        tokens.extend(found)
        labels.extend([0] * len(found))
        groups.clear()

    for m in _WORD.finditer(text) if _ANY.search(text) else ():
        raw = m[0]
        if not _ANY.search(raw):
            continue
        start = m.start() + len(raw) - len(raw.lstrip(_EDGES))
        end = m.end() - len(raw) + len(raw.rstrip(_EDGES))
        if start >= end:
            continue
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        match = next((x for x in spans[at : at + 4] if x[0] < end and x[1] > start), None)
        group = match is None and _GROUP.fullmatch(text, start, end)
        if groups and not (group and _GAP.fullmatch(text, groups[-1][1], start)):
            close()
        if group:
            groups.append((start, end))
        elif match and match == last:
            tokens[-1] = (tokens[-1][0], end)
        else:
            tokens.append((start, end))
            labels.append(match[2] + 1 if match else 0)
        last = match
    close()
    return tokens, labels


def _shape(token: str) -> str:
    """Runs of digits by length, of letters as one sign, the rest as it is.

    Numbers have the same shape with and without a country code, whatever signs
    part their groups. Those as long as a card's are marked if their check digit
    is wrong.
    """
    token = _COUNTRY.sub("", token[:64])
    digits = _digits(token)
    wrong = "!" * (12 <= len(digits) <= 19 and not re.search(r"[^0-9 ()-]", token) and not _luhn(digits))
    token = re.sub(r"[ ()-]+", "-", re.sub(r"[^\W\d_]+", "a", token)).strip("-")
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", token) + wrong


def _likely_part(text: str, token: tuple[int, int], shapes: dict) -> tuple[int, int]:
    """The longest part of a number in groups that has the shape of personal data, else ``token``.

    Other numbers may stand right before or after it.
    """
    groups = [m.span() for m in _WORD.finditer(text, *token)]
    if len(groups) < 3 or _shape(text[slice(*token)]) in shapes:
        return token
    for n in range(len(groups) - 1, 1, -1):
        for first, last in zip(groups, groups[n - 1 :], strict=False):
            counts = shapes.get(_shape(text[first[0] : last[1]]), [1])
            if 2 * counts[0] < sum(counts):
                return first[0], last[1]
    return token


def _links(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs of tokens that repeat or resemble each other, as a chain per likeness.

    Alike are tokens with the same letters and digits, with the same last seven
    digits, and with the same part before an @.
    """
    alike = defaultdict(list)
    for i, (start, end) in enumerate(tokens):
        token = text[start:end].lower()
        digits = _digits(token)
        names = {re.sub(r"[\W_]+", "", token)}
        if len(digits) >= 7:
            names.add(f"digits {digits[-7:]}")
        if "@" in token:
            names.add(f"name {token.split('@')[0]}")
        for name in names:
            if len(name) >= 7:
                alike[name].append(i)
    return sorted({pair for group in alike.values() for pair in zip(group, group[1:], strict=False)})


def _by_chance(counts: np.ndarray) -> np.ndarray:
    """How often two labels would go together by chance."""
    return counts.sum(1, keepdims=True) * counts.sum(0, keepdims=True) / max(counts.sum(), 1)


def train(texts: Iterator[str]) -> dict:
    """Label counts of shapes, label rates, and log potentials of neighbours and similar tokens.

    The rates stand in for shapes not seen: those of tokens whose shape occurs
    once, and those of tokens with a link, as personal data is repeated more often.
    """
    shapes: dict[str, Counter] = defaultdict(Counter)
    near, alike = np.zeros((5, 5)), np.zeros((5, 5))
    for text in texts:
        tokens, labels = _tokens(text, base_spans(text))
        for (start, end), label in zip(tokens, labels, strict=True):
            shapes[_shape(text[start:end])][label] += 1
        for a, b in zip(labels, labels[1:], strict=False):
            near[a, b] += 1
        for i, j in _links(text, tokens):
            alike[labels[i], labels[j]] += 1
            alike[labels[j], labels[i]] += 1
    rates = np.array([1.0, 0.1, 0.1, 0.1, 0.1]) + sum(np.eye(5)[[*c]].sum(0) for c in shapes.values() if c.total() == 1)
    rates /= rates.sum()
    # One datum has one label unless the texts say otherwise.
    alike += 5 * (0.9 * np.diag(rates) + 0.1 * np.outer(rates, rates))
    return {
        "shapes": {s: [c[k] for k in range(5)] for s, c in shapes.items() if c.total() > 1},
        "rates": [rates.tolist(), (alike.sum(0) / alike.sum()).tolist()],
        "near": np.log((near + 1) / (_by_chance(near) + 1)).tolist(),
        "alike": np.log(alike / _by_chance(alike)).tolist(),
    }


def infer(text: str, spans: list[Span], model: dict) -> list[Span]:
    """Spans that the field adds to the pattern matches ``spans``."""
    tokens, labels = _tokens(text, spans)
    if all(labels):
        return []
    links = _links(text, tokens)
    rates, linked = np.array(model["rates"]), {i for pair in links for i in pair}
    tokens = [
        token if label or i in linked else _likely_part(text, token, model["shapes"])
        for i, (token, label) in enumerate(zip(tokens, labels, strict=True))
    ]
    own = np.zeros((len(tokens), 5))
    for i, ((start, end), label) in enumerate(zip(tokens, labels, strict=True)):
        counts = np.array(model["shapes"].get(_shape(text[start:end]), [0] * 5)) + rates[int(i in linked)]
        own[i] = np.log(counts / counts.sum()) if not label else np.where(np.arange(5) == label, 0.0, -30.0)
    chain = [(i, i + 1) for i in range(len(tokens) - 1)]
    edges = np.array(chain + links, int).reshape(-1, 2)
    potential = np.array([model["near"]] * len(chain) + [model["alike"]] * len(links)).reshape(-1, 5, 5)
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), 5))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        ahead = (belief[source] - messages[back])[:, :, None] + potential
        top = ahead.max(axis=1)
        new = top + np.log(np.exp(ahead - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    best = chance.argmax(axis=1)
    return [
        (*tokens[i], int(best[i]) - 1)
        for i in range(len(tokens))
        if not labels[i] and best[i] and chance[i, best[i]] > CERTAIN
    ]


def _said(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, end, k in spans)


def _masked(text: str, spans: list[Span]) -> str:
    out, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _found(batches: Iterator[pa.RecordBatch], model: dict, masked: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, marks, spans_out, texts = [], [], [], []
        for text in batch["text"].to_pylist():
            base = base_spans(text or "")
            spans = sorted({*base, *infer(text or "", base, model)}, key=lambda s: (s[0], s[2], s[1]))
            kinds = Counter(k for _, _, k in base)
            counts.append([kinds[k] for k in range(4)])
            marks.append(hashlib.sha256(_said(base).encode()).hexdigest())
            spans_out.append(_said(spans))
            if masked:
                texts.append(_masked(text, spans) if spans else text)
        columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] if counts else [pa.array([], pa.int64())] * 4
        last = [pa.array(texts, pa.string())] if masked else []
        yield pa.RecordBatch.from_arrays(
            [batch["row"], *columns, pa.array(marks, pa.string()), pa.array(spans_out, pa.string()), *last],
            ["row", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", *["masked"] * masked],
        )


def _sample(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The ``SAMPLE_TEXTS`` texts of smallest hash among those with a digit or an @.

    Only texts below a hash bound, about twice as many, leave the tasks that read them.
    """
    telling = docs.select(F.col(text).cast("string").alias("text"), F.xxhash64(key, text).alias("draw"))
    telling = telling.where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, 2 * SAMPLE_TEXTS / max(telling.count(), 1))
    bound = min(int(share * 2**64) - 2**63, 2**63 - 1)
    return telling.where(F.col("draw") <= bound).orderBy("draw").limit(SAMPLE_TEXTS).select("text")


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text", masked: bool = False) -> DataFrame:
    """``docs`` without its text, with what personal data each text holds.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count pattern matches and
    ``base_sha256`` is the hash of their spans; ``spans`` lists all spans, those
    of the random field included, as kind:start:end in characters. A null text
    is an empty one, repeated rows get equal results, and long texts take time in
    proportion to their length. A table without rows gives none. With ``masked``, column ``masked`` is the text with spans
    replaced by their kind. Columns of ``docs`` named like new ones are replaced.
    """
    added = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", *["masked"] * masked]
    trained = _sample(docs, key, text).coalesce(1).mapInArrow(_trained, "model string").first()
    model = json.loads(trained[0])
    names = [c for c in docs.columns if c != text and c.lower() not in added]
    rows = docs.select(F.struct(*names).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [
            rows.schema["row"],
            *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
            *(T.StructField(c, T.StringType()) for c in added[4:]),
        ]
    )
    return rows.mapInArrow(lambda x: _found(x, model, masked), schema).select("row.*", *added)


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = train(text for batch in batches for text in batch["text"].to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([json.dumps(model)])], ["model"])
