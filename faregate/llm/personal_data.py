"""Find and redact personal data: exact patterns, and looser candidates judged by boosted trees.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are always taken. Beyond
them, generators with high recall propose spans that may overlap; boosted trees score each by its
format and the words before it, and a threshold per kind decides what is redacted as well. Thresholds are
set for precision on ways of writing that the judging trees were not fitted on.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import boosted_trees
from faregate.llm.shared import table

BASE_KINDS = ("email", "ip", "card", "phone")
#: In this order spans with the same start are listed.
KINDS = (*BASE_KINDS, "secret", "iban", "national_id")

Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The patterns below start only where a run of digits starts: elsewhere they could not match anew.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, found from each ``@`` so that long runs of letters are read only once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Every well-formed item, leftmost first and non-overlapping within its kind."""
    spans = list(_emails(text))
    if _DIGITS.search(text):
        spans += ((*m.span(), "ip") for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split(".")))
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() <= 40 and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        if "+" in text:
            spans += ((*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15)
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


# --- candidates beyond the exact patterns --------------------------------------------------------

_GENERATORS = {
    "email": re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]{2,63}){1,4}"),
    "card": re.compile(r"(?<![\w.-])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.-])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,5}){2,4}(?![\w-])"),
    # After a label that ends in = or :, or any long run of letters and digits.
    "secret": re.compile(r"\b(?i:token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key)\"? ?[:=] ?\"?[^\s\"]{6,}+\"?"
                         r"|(?<![\w+/=.-])(?=[A-Za-z_+/.-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_+/.-]{14,}+(?<![.-])=*"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "national_id": re.compile(r"(?<![\w.-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
}
#: Words before a span that speak for or against each kind.
_HINTS = {
    "email": ("mail", "contact", "write", "schreib", "correo", "courriel"), "card": ("card", "visa", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "anruf", "llam", "appel"), "secret": ("token", "secret", "password", "key", "bearer", "credential", "login"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"), "national_id": ("ssn", "social", "security", "id"),
}
_AGAINST = ("order", "invoice", "version", "isbn", "total", "page", "serial", "part", "year", "figure", "item", "article", "ref", "checksum", "commit", "file", "hash")
_CONTEXT_CHARS = 30
#: How well-known services start their keys, and signed web tokens.
_KEY_START = re.compile(r"AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk[-_]|pk_|xox[abp]-")
_CLASS_CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")


def iban_valid(found: str) -> bool:
    """Whether the check digits of an account number fit: moved to the end, letters as 10 to 35, it leaves 1 by 97."""
    plain = found.replace(" ", "")
    return len(plain) <= 34 and plain.isascii() and plain.isalnum() and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _features(text: str, span: Span) -> list[float]:
    start, end, kind = span
    found, before = text[start:end], text[max(0, start - _CONTEXT_CHARS):start].lower()
    digits = "".join(c for c in found if "0" <= c <= "9")
    n = len(found)
    return [
        KINDS.index(kind), n, len(digits), len(digits) / n, sum(c.isalpha() for c in found) / n,
        len(set(found)) / n, len(re.findall(r"[^\w]+", found)), float(len(digits) > 1 and luhn(digits)),
        float("@" in found), float("(" in found or "[" in found), float(digits[:1] in ("3", "4", "5", "6")),
        float(any(h in before for h in _HINTS[kind])), float(any(h in before for h in _AGAINST)),
        float(found[:1].isupper()), float("." in found),
        float(kind == "iban" and iban_valid(found)), float(kind == "secret" and _KEY_START.match(found) is not None),
        len(_CLASS_CHANGE.findall(found)) / n, float("=" in found or ":" in found), found.count(" at "),
    ]


def candidates(text: str) -> list[Span]:
    """Everything that may be personal data; spans may overlap."""
    digits = _DIGITS.search(text) is not None
    runs = {
        "email": "@" in text or "(at)" in text or "[at]" in text or " dot " in text,
        "secret": digits or "=" in text or ":" in text,
    }
    return [(*m.span(), kind) for kind, pattern in _GENERATORS.items() if runs.get(kind, digits) for m in pattern.finditer(text)]


#: Ways to write personal data, and what looks like it, with the item in ⟨⟩. {w} is a word, {d4} four digits, {h8} hex digits,
#: {A4} capitals, {M4} capitals and digits, {k9} letters and digits, {u9} these and - and _, {c} a card number in dotted groups.
_WRITTEN = {
    ("email", 1): ("mail me: ⟨{w}(at){w}.com⟩", "contact ⟨{w}.{w} (at) {w} dot org⟩", "⟨{w}[at]{w}[dot]net⟩ for more", "⟨{w}{d2} [at] {w} [dot] io⟩",
                   "e-mail ⟨{w}_{w}(at){w}.co.uk⟩", "{w} ⟨{w}(at){w}(dot)de⟩"),
    ("email", 0): ("sold ⟨{w} at {w}.com⟩", "a ⟨{w} at {w} dot {w}⟩", "she was ⟨{w} at {w}. The⟩ {w}", "read it ⟨{w} at {w}.org⟩", "⟨{w} at {w}. And⟩ {w}",
                   "the {w} ⟨{w} at {w}. {w}⟩"),
    ("card", 1): ("card ⟨{c}⟩", "visa ⟨{c}⟩ until {d2}/{d2}", "{w} karte: ⟨{c}⟩", "paid with ⟨{c}⟩", "tarjeta ⟨{c}⟩", "{w} ⟨{c}⟩"),
    ("card", 0): ("order ⟨{d16}⟩", "{w} ⟨{d16}⟩", "serial ⟨{d4}.{d4}.{d4}.{d4}⟩", "{w} ⟨{d4} {d4} {d4} {d4}⟩", "ref ⟨{d4}-{d4}-{d4}-{d4}⟩", "{w} ⟨4{d15}⟩ {w}"),
    ("phone", 1): ("phone ⟨({d3}) {d3}-{d4}⟩", "call ⟨{d3}-{d3}-{d4}⟩", "tel. ⟨0{d3} {d4} {d3}⟩", "fax ⟨0{d2}/{d7}⟩", "mobile: ⟨0{d4} {d6}⟩", "phone: ⟨{d3}.{d3}.{d4}⟩"),
    ("phone", 0): ("order ⟨{d3} {d3} {d3}⟩", "on ⟨20{d2}-{d2}-{d2}⟩", "total ⟨{d12}⟩", "{w} ⟨{d9}⟩", "since ⟨{d2}.{d2}.20{d2}⟩", "{w} ⟨{d16}⟩", "isbn ⟨978-{d2}-{d5}-{d2}⟩",
                   "in ⟨19{d2} 19{d2} 20{d2}⟩", "{w} ⟨{d4} {d4} {d4}⟩"),
    ("secret", 1): ("⟨token = \"{h32}\"⟩", "⟨password: {k12}⟩", "⟨api_key={u40}⟩", "Authorization: Bearer ⟨eyJ{u30}.eyJ{u60}.{u43}⟩", "my key is ⟨AKIA{M16}⟩",
                    "push with ⟨ghp_{k36}⟩", "{w} ⟨sk_live_{k24}⟩", "the access key ⟨{k40}⟩", "⟨secret={u300}⟩", "login with ⟨{u32}⟩", "bearer ⟨{u64}⟩", "{w} ⟨AIza{u35}⟩"),
    ("secret", 0): ("⟨token: {w}{w}{w}⟩", "⟨password: required⟩", "checksum ⟨{h64}⟩", "commit ⟨{h40}⟩", "file ⟨{w}-{w}-20{d2}-{d2}.csv⟩", "see ⟨www.{w}.com/{w}/{d6}⟩",
                    "id ⟨{h8}-{h4}-{h4}-{h4}-{h12}⟩", "part ⟨{A3}-{d6}-{A2}-{d4}⟩", "{w} ⟨{d20}⟩", "⟨{w}_{w}_{w}_{w}_{d2}⟩", "{w} ⟨{w}{w}{w}{d1}⟩", "⟨secret: {w}{w}⟩",
                    "{w} ⟨{d16}⟩", "at ⟨20{d2}-{d2}-{d2}T{d2}.{d2}.{d2}⟩"),
    ("iban", 1): ("iban ⟨DE{d20}⟩", "account ⟨FR{d2} {d4} {d4} {d4} {d4} {d4} {d3}⟩", "konto ⟨ES{d22}⟩", "pay to ⟨GB{d2} {A4} {d4} {d4} {d4} {d2}⟩", "{w} ⟨NL{d2}{A4}{d10}⟩"),
    ("iban", 0): ("part ⟨AB{d2}ABCD{d4}⟩", "serial ⟨SN{d14}⟩", "{w} ⟨XK{d2} TYPE {d4}⟩", "ref ⟨{A2}{d18}⟩", "{w} ⟨{A2}{d2} {d4} {d4} {d4}⟩"),
    ("national_id", 1): ("ssn ⟨{d3}-{d2}-{d4}⟩", "social security number ⟨{d3} {d2} {d4}⟩", "ssn: ⟨{d3} {d2} {d4}⟩", "social security: ⟨{d3}-{d2}-{d4}⟩"),
    ("national_id", 0): ("part ⟨{d3}-{d2}-{d4}⟩", "{w} ⟨{d3} {d2} {d4}⟩", "order ⟨{d3}-{d2}-{d4}⟩", "{w} ⟨{d3}-{d2}-{d4}⟩"),
}
_LETTERS = {"d": "0123456789", "h": "0123456789abcdef", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "w": "abdeilmnorstu"}
_LETTERS["M"] = _LETTERS["A"] + _LETTERS["d"]
_LETTERS["k"] = _LETTERS["M"] + _LETTERS["A"].lower()
_LETTERS["u"] = _LETTERS["k"] + "-_"
FOLDS = 3


def training_examples(each: int, seed: int) -> tuple[list[tuple[str, Span]], np.ndarray, np.ndarray]:
    """Candidates in ``each`` invented snippets of every way of writing, whether they are personal data, and a fold.

    All snippets of one way of writing are in the same fold.
    """
    rng = np.random.default_rng(seed)

    def filled(slot: re.Match) -> str:
        if slot[1] == "c":
            body = str(rng.integers(3, 7)) + "".join(rng.choice(list(_LETTERS["d"]), 14))
            body += next(c for c in "0123456789" if luhn(body + c))
            return ".".join(body[i:i + 4] for i in range(0, 16, 4))
        return "".join(rng.choice(list(_LETTERS[slot[1]]), int(slot[2] or rng.integers(2, 9))))

    out, labels, folds = [], [], []
    for (kind, label), ways in _WRITTEN.items():
        for number, way in enumerate(ways * each):
            before, item, after = re.split("[⟨⟩]", re.sub(r"\{(\w)(\d*)\}", filled, f"{{w}} {{w}} {way} {{w}}."))
            if (kind, label) == ("iban", 1):
                item = next(i for n in range(2, 99) if iban_valid(i := f"{item[:2]}{n:02}{item[4:]}"))
            text, start, end = before + item + after, len(before), len(before) + len(item)
            for span in candidates(text):
                if span[0] < end and span[1] > start:
                    out.append((text, span))
                    labels.append(label and span[2] == kind and 2 * (min(end, span[1]) - max(start, span[0])) > end - start)
                    folds.append(number % len(ways) % FOLDS)
    return out, np.array(labels, float), np.array(folds)


@lru_cache(maxsize=4)
def judged_examples(each: int = 40, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the training examples, whether they are personal data, and the score that trees fitted without
    their way of writing give them."""
    examples, y, folds = training_examples(each, seed)
    x = np.array([_features(*e) for e in examples])
    scores = np.zeros(len(y))
    for fold in range(FOLDS):
        held = folds == fold
        scores[held] = boosted_trees.predict(boosted_trees.fit(x[~held], y[~held]), x[held])
    return x, y, scores


@lru_cache(maxsize=4)
def trained_model(precision: float = 0.97) -> tuple[list, dict[str, float]]:
    """Trees fitted on all examples, and for each kind the lowest threshold from 0.3 that reaches ``precision`` on ways of
    writing that the scoring trees had not seen (above 1, so never met, where none does)."""
    x, y, scores = judged_examples()
    thresholds = {}
    for k, kind in enumerate(KINDS):
        mine = x[:, 0] == k
        steps = [t for t in np.linspace(0.3, 0.99, 70) if (chosen := mine & (scores >= t)).any() and y[chosen].mean() >= precision]
        thresholds[kind] = float(min(steps, default=1.1))
    return boosted_trees.fit(x, y), thresholds


def find_spans(text: str | None, model: tuple[list, dict[str, float]]) -> tuple[list[Span], list[Span]]:
    """The exact spans of a text, and all spans: these and the accepted candidates between them.

    A secret may hold exact spans, as a long key can hold the digits of a card: its parts around them count too,
    if they are most of it.
    """
    base = base_spans(text or "")
    taken = list(base)
    if proposed := candidates(text or ""):
        trees, thresholds = model
        scores = boosted_trees.predict(trees, np.array([_features(text, s) for s in proposed]))
        exact = _merged(base)
        free = _outside(proposed, exact)
        parts = {proposed[i]: _around(proposed[i], exact) for i in np.flatnonzero(~free) if proposed[i][2] == "secret"}
        mostly = {s for s, around in parts.items() if 2 * sum(end - start for start, end, _ in around) > s[1] - s[0]}
        best_first = sorted((i for i, s in enumerate(proposed) if free[i] or s in mostly), key=lambda i: (-scores[i], proposed[i]))
        for span in _best_apart([proposed[i] for i in best_first if scores[i] >= thresholds[proposed[i][2]]]):
            taken += parts.get(span, [span])
    return base, sorted(taken, key=_order)


def _outside(spans: list[Span], taken: list[tuple[int, int]]) -> np.ndarray:
    """Which spans touch none of the sorted intervals ``taken``."""
    if not taken:
        return np.ones(len(spans), bool)
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken])
    before = np.searchsorted(starts, [e for _, e, _ in spans], "left")  # intervals that start before the span ends
    return np.array([k == 0 or ends[k - 1] <= s for k, (s, _, _) in zip(before, spans, strict=True)])


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The places that spans sorted by their start cover, as intervals that lie apart."""
    out: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _around(span: Span, taken: list[tuple[int, int]]) -> list[Span]:
    """The parts of a span outside ``taken``, sorted intervals that lie apart."""
    at, end, kind = span
    parts = []
    for start, stop in taken[bisect.bisect_left(taken, at, key=lambda t: t[1]):]:
        if start >= end:
            break
        if start > at:
            parts.append((at, start, kind))
        at = max(at, stop)
    return [*parts, (at, end, kind)] if at < end else parts


def _best_apart(ranked: list[Span]) -> list[Span]:
    """Of spans listed best first, those that overlap no better one."""
    starts: list[int] = []
    kept: dict[int, Span] = {}
    for span in ranked:
        i = bisect.bisect_left(starts, span[1])
        if i == 0 or kept[starts[i - 1]][1] <= span[0]:
            bisect.insort(starts, span[0])
            kept[span[0]] = span
    return list(kept.values())


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document with the personal data in its whole text.

    Adds the number of exact spans of each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), their
    list ``base_spans``, and ``spans`` with the accepted candidates too. Lists read ``kind:start:end``
    in code points, end exclusive, joined by commas. A null text counts as empty. Other columns are never read.
    """
    model = trained_model()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, every = find_spans(text, model)
            kinds = [kind for _, _, kind in base]
            rows.append((*(kinds.count(k) for k in BASE_KINDS), _listed(base), _listed(every)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans"])

    found = docs.select(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)), find(F.col(f"`{text}`")).alias("f"))
    return found.select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), "f.*")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind, like ``<EMAIL>``; null texts stay null.

    Overlapping spans become one mark, named after the first. All other columns are unchanged.
    """
    model = trained_model()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else _redacted(t, find_spans(t, model)[1]))

    return docs.withColumn(text, clean(F.col(f"`{text}`")))


def _redacted(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact spans, and all spans."""
    found = find_personal_data(table(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
