"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds what such data can't be without: at-signs, plus signs,
digits, `://` and words that announce an account. At each anchor a small parser expands to the
data's ends and checks them. Kinds:

* `email`, `ip` (parts up to 255), `card` (13 to 19 digits with a right Luhn digit), `phone`
  (international, 9 to 15 digits)
* `iban`: an account number after the word IBAN, with right check digits
* `account`: 6 to 17 digits after a word for an account
* `login`: user name and password in a web address, of any length; the user name may be empty

Spans of one kind never overlap; those of two kinds may. Positions count characters."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.texts import map_batches, slices

KINDS = ["email", "ip", "card", "phone", "iban", "account", "login"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?|n°))?[\s:#]{0,3}([0-9]{6,17})(?![0-9])", re.I)
_LOGIN = re.compile(r"://([^\s/@:]*+:[^\s/@]++)@")
# words that announce an account number
_ACCOUNT_CUES = ["account", "Account", "ACCOUNT", "acct", "Konto", "konto", "compte", "cuenta"]
_IBAN_CUES = ["IBAN", "Iban", "iban"]


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


class Finder:
    """The automaton and its parsers."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for cue, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in "0123456789"),
                          *((c, "iban") for c in _IBAN_CUES), *((c, "account") for c in _ACCOUNT_CUES)]:
            self.anchors.add_word(cue, kind)
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of everything found, by kind and then by start."""
        found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
        after = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
        for at, anchor in self.anchors.iter(text):
            if anchor == "digit":
                if at >= after["ip"]:
                    if m := _IP.match(text, at):
                        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                            found["ip"].append(m.span())
                    after["ip"] = (m or _DIGITS.match(text, at)).end()
                if at >= after["card"] and (m := _CARD.match(text, at)):
                    after["card"] = m.end()
                    if 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                        found["card"].append(m.span())
            elif anchor == "email":
                start = at
                while start > after["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (m := _DOMAIN.match(text, at)):
                    after["email"] = m.end()
                    found["email"].append((start, m.end()))
            elif anchor == "phone":
                if at >= after["phone"] and (m := _PHONE.match(text, at)):
                    after["phone"] = m.end()
                    if 9 <= len(_digits(m[0])) <= 15:
                        found["phone"].append(m.span())
            elif anchor == "iban":
                if at >= after["iban"] and (m := _IBAN.match(text, at + 1)) and _iban(m[1]):
                    after["iban"] = m.end(1)
                    found["iban"].append(m.span(1))
            elif anchor == "account":
                if at >= after["account"] and (m := _ACCOUNT.match(text, at + 1)):
                    after["account"] = m.end(1)
                    found["account"].append(m.span(1))
            elif at >= after["login"] and (m := _LOGIN.match(text, at - 2)):
                after["login"] = m.end(1)
                found["login"].append(m.span(1))
        return [(k, a, b) for k in KINDS for a, b in found[k]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans` per row; a null or empty text has none. Other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in finder.spans(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, spans {SPANS}")


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with `[kind]` in place of each span; of spans that overlap, the first gives the name."""
    out, end = [], 0
    for start, stop, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs`, with personal data in `text` replaced by its kind. Nulls stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            texts = [t and masked(t, finder.spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return map_batches(docs, run, docs.schema)


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text (`kind:start:end`, comma-joined) from `find_personal_data`."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS[:4]))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:4]),
                        F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
