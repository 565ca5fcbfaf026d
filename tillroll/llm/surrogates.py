"""Replacement of personal data by consistent surrogates.

Each detected entity gets a stand-in of its own kind, drawn by a secret key:
a number keeps its grouping, length and check digits, an address moves to a
range without owners, and a name keeps its gender, script and letter
case.  The draw depends on the entity and not on how it is written, so capitals,
separators and titles may differ between mentions; given and family
names are entities of their own, so that a person named in full is still the
one later called by the family name.  A table of all
distinct entities is checked for collisions: a surrogate that two entities
drew, or that is itself an entity of the corpus, is drawn again, round after
round until none is left.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged, with_lookup

#: Titles that announce a name, with the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Г-н": "m", "Господин": "m",
          "Mrs": "f", "Ms": "f", "Frau": "f", "Madame": "f", "Señora": "f", "Г-жа": "f", "Госпожа": "f",
          "Dr": "n", "Prof": "n"}
_TITLE = "(?:" + "|".join(TITLES) + ")"
#: A word that can be a name: no title, and without a possessive 's.
_NAME = rf"(?!{_TITLE}(?!\w))[^\W\d_]+(?:[-'’](?!s(?!\w))[^\W\d_]+)*"
_INITIALS = r"(?:[^\W\d_]\.[ ]?)*"
#: Words inside or before a family name that are no names themselves.
_PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|zu|bin|al)[ ])*"
#: What may stand between two digits of a phone number: nothing, or one of these.
_BREAK = r"(?:[ \u00a0\u202f.\u2011-]|[ ]?/[ ]?|[ ]-[ ])"
_GAP = _BREAK + "?"
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: Ways to write a phone number.  The lengths of North American, French and
#: Spanish numbers are fixed, so a number that follows isn't taken along.
PHONES = [
    r"(?:\+|00(?=[1-9]\d{0,2}[ \u00a0]))(?:" + "|".join([
        rf"1{_GAP}\(?\d{{3}}\)?(?:{_GAP}\d){{7}}",
        rf"3[34]{_GAP}(?:\(0\){_GAP})?\d(?:{_GAP}\d){{8}}",
        rf"[1-9]\d{{0,2}}{_GAP}\(\d{{1,5}}\){_GAP}\d(?:{_GAP}\d){{3,10}}",
        rf"[1-9](?:{_GAP}\d){{7,14}}"]) + ")",
    rf"(?<!\d[-./,:])0[1-9](?:{_GAP}\d\d){{4}}",
    rf"(?<!\d[-./,:])(?:\(0[1-9]\d{{1,4}}\){_GAP}|0[1-9]\d{{1,4}}{_BREAK})\d(?:{_GAP}\d){{4,8}}",
    r"(?<!\d[-./,:])0[1-9]\d{8,9}",
    rf"(?<!\d[-./,:])(?:[6-9]\d\d{_BREAK}\d\d|[89]\d{_BREAK}\d{{3}})(?:{_BREAK}\d\d){{2}}",
    r"(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{4}",
    # Three digits at the end are also how long numbers are grouped.
    r"(?:\(\d{2,4}\)[ .-]\d{3,4}[ .-]|\d{2,4}-\d{3,4}-|(?<!\d[ .])[6-9]\d\d[ .]\d{3}[ .])\d{3}(?![ .]\d{3}(?!\d))",
]
#: The part of a phone number that its surrogate keeps: country or trunk code.
KEPT = re.compile(rf"\+{_COUNTRY}|0?\d")
#: Kinds of entities in the order in which they are looked for.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{40}|[0-9a-f]{32}|[0-9a-f]{64})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ip6": r"(?<![\w:.])[23Ff][0-9A-Fa-f]{3}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?)(?!\w)",
    "card": r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:" + "|".join(PHONES) + r")(?!\d)",
    "name": rf"(?<!\w)(?:{_TITLE}\.?[ ]{{1,9}}){{1,5}}{_INITIALS}{_PARTICLES}"
            rf"(?P<name>{_NAME}(?:[ ]{_INITIALS}{_PARTICLES}{_NAME})?)",
}
FINDER = re.compile("|".join(f"(?P<{k}_>{p})" for k, p in PATTERNS.items()))
NAME = re.compile(rf"(?<![^\W_]){_NAME}(?![^\W_])")
LETTERS = re.compile(r"[^\W\d_]+")
#: What every entity has in its first word, but for names that a title
#: announced elsewhere in the text.
MARK = re.compile("|".join([*"0123456789@", *TITLES]))
#: Syllables of surrogate names by script: openings, middles, and endings by gender.
SYLLABLES = {
    "LATIN": (["Ba", "De", "Fi", "Ga", "Jo", "Ka", "Le", "Mi", "No", "Ra", "Sa", "Te", "Vi", "Za"],
              ["la", "ri", "no", "me", "do", "si", "ve", "ka", "lu", "ta"], {"m": "n", "f": "a", "n": "l"}),
    "CYRILLIC": (["Ба", "Де", "Ви", "Га", "Ка", "Ле", "Ми", "Но", "Ра", "Са", "Та", "За"],
                 ["ла", "ри", "но", "ме", "до", "си", "ве", "ка", "лу", "та"], {"m": "н", "f": "а", "n": "ль"}),
    "GREEK": (["Βα", "Γε", "Δη", "Κα", "Λε", "Μα", "Νι", "Πα", "Ρο", "Σω", "Τα", "Φι"],
              ["λα", "ρι", "νο", "με", "δο", "σι", "βε", "κα", "λου", "τα"], {"m": "ς", "f": "α", "n": "ν"}),
}
#: A surrogate that is taken is drawn again up to so many times.
MOST_DRAWS = 64


def _names(m: re.Match) -> list[tuple[int, int, str, str]]:
    """The given and family name after a title.  Words in small letters don't
    count, nor do initials, and one word alone is a family name."""
    words = [w for w in NAME.finditer(m["name"]) if not m["name"].startswith(".", w.end())]
    words = [w for w in words if not w[0][0].islower()] if not m["name"][0].islower() else []
    kinds = [f"given-{TITLES[re.match(r'[^ .]+', m[0])[0]]}"] * (len(words) - 1)
    kinds += ["family-f" if w[0][-1] in "аяАЯ" else "family-n" for w in words[-1:]]
    at = m.start("name")
    return [(at + w.start(), at + w.end(), kind, w[0]) for kind, w in zip(kinds, words)]


def _mentions(text: str, found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Where the names among ``found`` stand without a title, before or after
    the titled place, alone or as part of a double name.  Capitals may differ
    after the first letter; the value is that of the titled name."""
    named: dict[str, tuple[str, str]] = {}
    for _, _, kind, value in found:
        if kind.startswith(("given", "family")) and len(value) > 1:
            named.setdefault(value.casefold(), (kind, value))
    out, at = [], 0
    for start, end in [(x[0], x[1]) for x in found] + [(len(text), len(text))] if named else []:
        for word in NAME.finditer(text, at, start):
            whole = word[0].casefold() in named
            for part in [word] if whole else LETTERS.finditer(text, *word.span()):
                if not part[0][0].islower() and part[0].casefold() in named:
                    out.append((*part.span(), *named[part[0].casefold()]))
        at = end
    return out


def _checked(m: re.Match) -> tuple[str, int] | None:
    """Kind and end of a match, if its address or account number is a valid one.
    An account number may have taken along words after it."""
    kind = m.lastgroup[:-1]
    if kind == "ip6":
        try:
            ipaddress.IPv6Address(m[0])
        except ValueError:
            return None
    if kind == "iban":
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 14, -1) if m[0][i] == " ")]
        valid = (e for e in ends if _remainder(m.string[m.start():e].replace(" ", "")) == 1)
        return next(((kind, e) for e in valid), None)
    return kind, m.end()


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of what the text holds, left to right."""
    out, text, at = [], text or "", 0
    while mark := MARK.search(text, at):
        word = max(at, text.rfind(" ", at, mark.start()) + 1)
        m = next(filter(None, (FINDER.match(text, i) for i in range(word, mark.start() + 1))), None)
        found = _checked(m) if m else None
        at = found[1] if found else mark.start() + 1
        if found and m["name"]:
            out += _names(m)
        elif found:
            out.append((m.start(), at, found[0], text[m.start():at]))
    # A title without gender doesn't hide the one that another title tells.
    told = {v.casefold(): k for _, _, k, v in out if k in ("given-m", "given-f")}
    out = [(a, b, told.get(v.casefold(), k) if k == "given-n" else k, v) for a, b, k, v in out]
    return sorted(out + _mentions(text, out))


def _slots(kind: str, value: str) -> list[int]:
    """Where a number has the digits and letters that count: without the zeros
    of an international prefix or an optional trunk code."""
    idle = set()
    if kind == "phone":
        idle = {i for m in re.finditer(r"\A00(?=[1-9])|\(0\)", value) for i in range(*m.span())}
    return [i for i, c in enumerate(value) if c.isalnum() and i not in idle]


def identity(kind: str, value: str) -> str:
    """What is equal for all ways to write an entity."""
    if kind == "ip6":
        return ipaddress.IPv6Address(value).exploded
    if kind == "ip" or kind == "email" or kind.startswith(("given", "family")):
        return value.casefold()
    plus = "+" if kind == "phone" and re.match(r"\+|00[1-9]", value) else ""
    return plus + "".join(value[i] for i in _slots(kind, value)).upper()


def _remainder(account: str) -> int:
    """An account number modulo 97, its first four characters moved to the end."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _luhn(digits: str) -> int:
    """The check digit of a card number without its last digit."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def drawn(kind: str, who: str, key: bytes, attempt: int) -> str:
    """The identity of the stand-in that ``key`` draws for the entity with
    identity ``who`` at this attempt."""
    seed = hmac.new(key, f"{kind}\0{who}\0{attempt}".encode(), hashlib.sha512).digest()
    number = int.from_bytes(seed, "big")

    def draw(choices):
        nonlocal number
        number, i = divmod(number, len(choices))
        return choices[i]

    if kind == "email":
        return "".join(draw("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) + "@" + draw(
            ["example.com", "example.net", "example.org"])
    if kind == "ip":
        return ".".join(str(draw(r)) for r in (range(240, 256), range(256), range(256), range(256)))
    if kind == "ip6":
        return ":".join(["2001", "0db8", *(f"{draw(range(1 << 16)):04x}" for _ in range(6))])
    if kind.startswith(("given", "family")):
        script = unicodedata.name(who[0], "").split(" ")[0]
        if script in SYLLABLES:
            firsts, middles, ends = SYLLABLES[script]
            return (draw(firsts) + "".join(draw(middles) for _ in range(2 + attempt)) + ends[kind[-1]]).casefold()
        near = [chr(c) for c in range(ord(who[0]) & ~63, (ord(who[0]) | 63) + 1) if chr(c).isalpha()]
        return "".join(draw(near) for _ in range(min(len(who), 12) + attempt // 4)).casefold()
    made = [draw("0123456789ABCDEF") if kind == "secret" else draw("0123456789") if c.isdigit()
            else draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isalpha() else c for c in who]
    if kind == "phone" and (kept := KEPT.match(who)):
        made[:kept.end()] = kept[0]
    if kind == "card":
        made[-1] = str(_luhn("".join(made[:-1])))
    if kind == "iban":
        made[:4] = who[:2] + "00"
        made[2:4] = f"{98 - _remainder(''.join(made)):02d}"
    return "".join(made)


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """The stand-in that ``key`` draws for an entity at this attempt, written as
    ``value`` is."""
    new = drawn(kind, identity(kind, value), key, attempt)
    if kind.startswith(("given", "family")):
        new = new[:-1] + "ς" if new.endswith("σ") else new
        return new.upper() if value.isupper() and len(value) > 1 else new.capitalize()
    if kind in ("email", "ip", "ip6"):
        return new
    out = list(value)
    for i, c in zip(_slots(kind, value), new.removeprefix("+")):
        out[i] = c.lower() if kind == "secret" else c
    return "".join(out)


def replaced(text: str, key: bytes, settled: dict[tuple[str, str], tuple[str, int]]) -> tuple[str, int]:
    """The text with its entities exchanged, and their number.  ``settled`` has,
    by kind and identity, the kind and the attempt by which an entity got its
    surrogate, if they aren't its own kind and the first."""
    out, at, found = [], 0, entities(text)
    for start, end, kind, _ in found:
        old = text[start:end]
        as_kind, attempt = settled.get((kind, identity(kind, old)), (kind, 0))
        out += [text[at:start], surrogate(as_kind, old, key, attempt)]
        at = end
    return "".join([*out, text[at:]]), len(found)


def redrawn_entities(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the entities in ``found`` (kind, value: the
    identity) whose first surrogate collides, with the first attempt that
    doesn't.  After it no surrogate is drawn twice and none is an entity of
    ``found``.  Fails if a kind has more entities than free surrogates."""
    @F.pandas_udf("string")
    def draws(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([drawn(k, v, key, int(n)) for k, v, n in zip(kinds, values, attempts)], dtype=object)

    left = staged(found.select("kind", "value").distinct(), "entities")
    taken = left.select(F.col("value").alias("surrogate"))
    settled, attempt = left.limit(0).withColumn("attempt", F.lit(0)), 0
    first = Window.partitionBy("surrogate").orderBy("kind", "value")
    while left.limit(1).count():
        if attempt == MOST_DRAWS:
            kinds = [r["kind"] for r in left.select("kind").distinct().collect()]
            raise ValueError(f"too few surrogates of the form of some entities: {', '.join(sorted(kinds))}")
        free = staged(left.withColumn("surrogate", draws("kind", "value", F.lit(attempt)))
                      .join(taken, "surrogate", "left_anti").withColumn("nth", F.row_number().over(first))
                      .where("nth = 1").select("kind", "value", "surrogate"), "entities")
        left = staged(left.join(free, ["kind", "value"], "left_anti"), "entities")
        taken = taken.unionByName(free.select("surrogate"))
        if attempt:
            settled = settled.unionByName(free.select("kind", "value", F.lit(attempt).alias("attempt")))
        attempt += 1
    return settled


def settled_entities(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, as_kind, attempt) of the entities in ``found`` whose
    surrogate isn't the first one of their own kind: redrawn ones, and given
    names after a title without gender, which take the gender that most other
    texts tell."""
    told = (found.where("kind in ('given-m', 'given-f')").groupBy("value", "kind").count()
            .groupBy("value").agg(F.max_by("kind", F.struct("count", "kind")).alias("as_kind")))
    named = staged(found.select("kind", "value").distinct().join(told, "value", "left").select(
        "kind", "value", F.when(F.col("kind") == "given-n", F.coalesce("as_kind", "kind")).otherwise(F.col("kind"))
        .alias("as_kind")), "entities")
    redrawn = redrawn_entities(named.select(F.col("as_kind").alias("kind"), "value"), key)
    return (named.join(redrawn.withColumnRenamed("kind", "as_kind"), ["as_kind", "value"], "left")
            .where("as_kind != kind or attempt is not null")
            .select("kind", "value", "as_kind", F.coalesce("attempt", F.lit(0)).alias("attempt")))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, n_entities) for every row of ``docs``, with e-mail and IP
    addresses, account, card, phone and social security numbers, secrets and
    names exchanged for surrogates.  Names are those that follow a title
    somewhere in the text; there they go wherever they stand, with or without
    the title.  ``key`` must be secret, since whoever has it can test guesses.

    A surrogate follows from the key and the entity, so texts needn't meet a
    table of all entities: only those are told about an entity for which that
    isn't enough.  A null text stays null; repeated rows and rows without
    ``doc_id`` are treated like any other, and other columns are ignored.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def detected(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": identity(k, t[a:b])} for a, b, k, _ in entities(t)] for t in texts],
                         dtype=object)

    @F.pandas_udf("text string, n int")
    def rewritten(texts: pd.Series, settled: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else replaced(
            t, key, {} if m is None else {(x["kind"], x["value"]): (x["as_kind"], x["attempt"]) for x in m})
            for t, m in zip(texts, settled)], columns=["text", "n"])

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("sig"),
                       F.col("text").alias("suspect"))
    each = staged(rows.where("suspect is not null").select("sig", F.explode(detected("suspect")).alias("e"))
                  .select("sig", "e.*").distinct(), "entities")
    settled = staged(each.join(settled_entities(each, key), ["kind", "value"]).groupBy("sig")
                     .agg(F.collect_list(F.struct("kind", "value", "as_kind", "attempt")).alias("settled")), "entities")
    return (with_lookup(rows, settled, "sig")
            .select("doc_id", "text", rewritten("suspect", "settled").alias("new"))
            .select("doc_id", F.coalesce("new.text", "text").alias("text"), F.col("new.n").alias("n_entities")))
