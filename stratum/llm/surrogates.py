"""Replace personal data in texts by keyed surrogates of the same type and format.

Detected are e-mail addresses, phone numbers, IPv4 addresses, payment card numbers, names
after a form of address (Mr, Frau, Prof., ...) and every other mention of a part of such a
name in the same text.  A surrogate is the next value after the entity in a keyed circular
order of all values of its format: letters stay letters of the same script, case and kind
(vowel or consonant), digits stay digits, separators and country codes stay.  Each part of a
name has its own surrogate, so a full name and a later surname stay one person.  Common first
names are replaced by others of the same gender.

A value that collides with another format (a surname that would become a common first name,
say) is passed over for the next one in the order.  That depends on the entity and the key
alone, so two entities never share a surrogate, none keeps its own form, and one entity has
the same surrogate in every document.

Null text stays null; text without personal data is returned unchanged.
"""

from __future__ import annotations

import re
import secrets
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import slices

KINDS = ("email", "ip", "card", "phone", "name")
KEY_SETTING = "spark.stratum.surrogateKey"

#: Characters that replace each other: scripts, case and, where it keeps words readable, vowels and consonants.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "çñß", "ÇÑ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
#: Common first names by gender and script.
FIRST_NAMES = {
    ("m", "latin"): "James John Robert Michael David Thomas Peter Paul Daniel Mark Hans Klaus Stefan Jürgen Pierre "
                    "Jean Luc Antoine José Carlos Miguel Juan Pablo Luis".split(),
    ("f", "latin"): "Mary Anna Emma Sarah Laura Julia Susan Linda Karen Alice Petra Ursula Sabine Claire Marie "
                    "Sophie Camille María Carmen Lucía Elena Isabel Pilar Inés".split(),
    ("m", "cyrillic"): "Иван Пётр Алексей Дмитрий Сергей Николай Михаил Андрей".split(),
    ("f", "cyrillic"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
}
_COMMON = {name: names for names in FIRST_NAMES.values() for name in names}
TITLES = ("Mr Mrs Ms Miss Herr Frau Monsieur Madame Mme Sr Sra Señor Señora Господин Госпожа "
          "Dr Doctor Doktor Docteur Prof Professor Доктор Профессор").split()

_CLASS = {ord(c): a for a in ALPHABETS for c in a}
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_IP = re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)")
_CARD = re.compile(r"(?<![\w-])[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])")
_PHONE = re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])"
                    r"|(?<![\w+])\+\d{8,15}(?!\w)")
_NUMBER = re.compile(r"\d[\d ().-]{5,}\d")
_WORD = re.compile(r"\w+")
_NAME = re.compile(rf"(?<!\w)(?:(?:{'|'.join(TITLES)})\.?\x20)+(?P<name>[^\W\d_a-zа-я]\w+(?:\x20[^\W\d_a-zа-я]\w+)?)")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after, at = 0, text.find("@")
    while at >= 0:
        start, domain = after + len(text[after:at].rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        after, at = at + 1, text.find("@", at + 1)


def find(text: str) -> list[tuple[int, int, str]]:
    """The (start, stop, kind) of all personal data, in order and without overlaps."""
    found = [(a, b, "email") for a, b in _emails(text)]
    if _NUMBER.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        found += [(*m.span(), "card") for m in _CARD.finditer(text)]
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text)]
    if any(title in text for title in TITLES) and (names := [m.span("name") for m in _NAME.finditer(text)]):
        parts = {part for a, b in names for part in text[a:b].split(" ")}
        found += [(a, b, "name") for a, b in names]
        found += [(*m.span(), "name") for m in _WORD.finditer(text) if m[0] in parts]
    out, stop = [], 0
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if span[0] >= stop:
            out.append(span)
            stop = span[1]
    return out


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed one-to-one mapping of 0..size-1 onto itself, or its inverse: a balanced Feistel network, repeated until in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    told = lambda n, part: int.from_bytes(blake2b(f"{tweak}|{size}|{n}|{part}".encode(), key=key).digest(), "big") & low
    while True:
        left, right = value >> half, value & low
        for n in range(6):
            if back:
                left, right = right ^ told(5 - n, left), left
            else:
                left, right = right, left ^ told(n, right)
        value = left << half | right
        if value < size:
            return value


def following(value: int, size: int, key: bytes, tweak: str) -> int:
    """The next of 0..size-1 in a keyed circular order: one-to-one, and never the value itself unless it is the only one."""
    return permute((permute(value, size, key, tweak) + 1) % size, size, key, tweak, back=True)


@lru_cache(maxsize=1 << 16)
def _alphabet(char: str) -> str | None:
    """The characters that may replace this one, itself included; None for what is neither letter nor digit.

    Letters outside ``ALPHABETS`` are replaced by those of their script and kind among the 256
    code points around them.
    """
    if ord(char) in _CLASS or not char.isalnum():
        return _CLASS.get(ord(char))
    kind = lambda c: (unicodedata.category(c), re.split("[ -]", unicodedata.name(c, ""))[0])
    first = ord(char) & ~0xFF
    return "".join(c for c in map(chr, range(first, first + 256)) if ord(c) not in _CLASS and kind(c) == kind(char))


def _next_text(text: str, key: bytes, tweak: str) -> str:
    """The next one among all texts of this format; characters that are neither letters nor digits stay."""
    classes = [_alphabet(c) for c in text]
    shape = "".join(c if a is None else a[0] for c, a in zip(text, classes))
    value, size = 0, 1
    for c, a in zip(text, classes):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value, out = following(value, size, key, f"{tweak}|{shape}"), []
    for c, a in zip(reversed(text), reversed(classes)):
        if a:
            value, k = divmod(value, len(a))
            c = a[k]
        out.append(c)
    return "".join(reversed(out))


def _luhn_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _ip_range(text: str) -> tuple:
    a = int(text.split(".")[0])
    return (a in (0, 10, 127), a if a in (0, 10, 127) else a >= 224)


def _next_such(text: str, key: bytes, tweak: str, same) -> str:
    """The next text for which ``same`` holds; as it holds for the text itself, the mapping stays one-to-one."""
    text = _next_text(text, key, tweak)
    while not same(text):
        text = _next_text(text, key, tweak)
    return text


def _name_part(part: str, key: bytes) -> str:
    if names := _COMMON.get(part):
        return names[following(names.index(part), len(names), key, f"name|{names[0]}")]
    new = _next_such(part, key, "name", lambda t: t not in _COMMON)
    return new if new != part else part + part[-1]  # No other name has this format.


@lru_cache(maxsize=1 << 16)
def surrogate(entity: str, kind: str, key: bytes) -> str:
    """The entity's replacement."""
    if kind == "email":
        name, _, top = entity.rpartition(".")
        new = _next_text(name, key, kind)
        return f"{new if new != name else new + 'x'}.{top}"
    if kind == "ip":
        head = entity.split(".")
        value = int.from_bytes(bytes(map(int, head)), "big")
        while True:
            value = following(value, 1 << 32, key, kind)
            new = ".".join(map(str, value.to_bytes(4, "big")))
            if _ip_range(new) == _ip_range(entity):
                return new
    if kind == "card":
        digits = re.sub(r"\D", "", entity)
        body = digits[0] + _next_text(digits[1:-1], key, f"{kind}|{digits[0]}")
        valid = digits[-1] == _luhn_digit(digits[:-1])
        shift = (int(digits[-1]) - int(_luhn_digit(digits[:-1]))) % 10
        new = iter(body + (_luhn_digit(body) if valid else str((int(_luhn_digit(body)) + shift) % 10)))
        return "".join(next(new) if c.isdigit() else c for c in entity)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .-])|\+\d{2}|", entity)[0]
        rest = entity[len(country):]
        zero = re.search(r"\d", rest)[0] == "0"
        return country + _next_such(rest, key, f"{kind}|{country}", lambda t: (re.search(r"\d", t)[0] == "0") == zero)
    return " ".join(_name_part(part, key) for part in entity.split(" "))


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with all personal data replaced, and the kinds of what was replaced."""
    spans = find(text)
    out, at = [], 0
    for a, b, kind in spans:
        out += [text[at:a], surrogate(text[a:b], kind, key)]
        at = b
    return "".join([*out, text[at:]]), [kind for _, _, kind in spans]


def replace_personal_data(documents: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, the text with surrogates, and how many entities of each kind were replaced."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    secret = blake2b(key.encode()).digest()

    def replace(batches):
        for part in slices(batches, "text"):
            done = [(None, []) if t is None else pseudonymise(t, secret) for t in part["text"].to_pylist()]
            counts = [pa.array([kinds.count(k) for _, kinds in done], pa.int32()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([t for t, _ in done], pa.string()), *counts],
                ["id", "text", *(f"n_{k}" for k in KINDS)])

    kind = documents.schema[id_column].dataType.simpleString()
    columns = ", ".join(f"n_{k} int" for k in KINDS)
    return rows.mapInArrow(replace, f"id {kind}, text string, {columns}").withColumnsRenamed(
        {"id": id_column, "text": text_column})


def documents_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key comes from the setting ``spark.stratum.surrogateKey``, which keeps surrogates
    stable between runs; without it, each run uses a new random key.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return replace_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"), key)
