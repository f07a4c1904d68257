"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates, addresses and access tokens are found by pattern and checked
(calendar, check digits, ranges). Each is replaced by another valid value of the
same form, chosen by a keyed permutation of all values of that form. So equal
values stay equal in every document, different ones stay different, and
without the key the original can't be computed.

The permutation is a Feistel network on the value's number within its form.
If the result falls outside the form, it is permuted again until it is inside.
Values too long for that have their signs shifted, half by half, in a Feistel
network of the same kind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
#: Dates stay within the span of years that they are in.
SPANS = [(dt.date(a, 1, 1).toordinal(), dt.date(b, 12, 31).toordinal()) for a, b in ((1900, 2099), (1000, 1899), (2100, 2999))]
#: Most bits of a value's number; longer values are permuted sign by sign.
MOST_BITS = 1024
#: International country codes: one digit, two, or else three.
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

FORMS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"(?<![\w\-])[A-Za-z0-9_\-]{24,}+(?![\w\-])",
    "date": r"(?<![\w.\-/])(?:\d{4}(?P<s>[\-/.])\d{1,2}(?P=s)\d{1,2}|\d{1,2}(?P<z>[\-/.])\d{1,2}(?P=z)\d{4})(?!(?![Tt]\d{2})[\w\-/]|\.\d)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "social": r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-])",
    "card": r"(?<![\w\-+])\d(?:[ \-]?\d){12,18}(?![\w\-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .\-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .\-]?\d{2,5}){1,4}"
    r"|(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
    r"|(?<![.,\-/])(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})[ .\-]?\d{3,5}[ .\-]?\d{3,5})(?!\w)",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in FORMS.items()))
#: Forms whose patterns may run on into digits that follow a value, such as a card's expiry month.
_GROUPED = {kind: re.compile(FORMS[kind]) for kind in ("iban", "card", "phone")}
_MAYBE = re.compile(r"[0-9@]")


class Permuter:
    """A keyed permutation of 0 .. size - 1 for every size and purpose."""

    def __init__(self, key: str) -> None:
        if not key:
            raise ValueError("pseudonyms need a secret key")
        self._key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def __call__(self, value: int, size: int, purpose: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                text = f"{purpose}:{size}:{turn}:{right}".encode()
                drawn = int.from_bytes(hashlib.blake2b(text, key=self._key, digest_size=64).digest()) & mask
                left, right = right, left ^ drawn
            value = left << half | right
            if value < size and valid(value):
                return value

    def signs(self, values: list[int], sizes: list[int], purpose: str) -> list[int]:
        """Permute a long value given as numbers, each below its size."""
        half = len(values) // 2
        parts, limits = [np.array(v, np.int64) for v in (values[:half], values[half:])], [np.array(v) for v in (sizes[:half], sizes[half:])]
        for turn in range(ROUNDS):
            own, other = turn % 2, 1 - turn % 2
            text = self._key + f"{purpose}:{turn}:".encode() + parts[other].tobytes()
            drawn = np.frombuffer(hashlib.shake_256(text).digest(4 * len(parts[own])), "<u4")
            parts[own] = (parts[own] + drawn) % limits[own]
        return np.concatenate(parts).tolist()


def _luhn(digits: str) -> int:
    """What the Luhn sum leaves modulo 10; 0 if the last digit is right."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10


def _iban_rest(code: str) -> int:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _refill(form: str, values: str) -> str:
    """Put new letters and digits at the places of the old ones, keeping separators."""
    new = iter(values)
    return "".join(next(new) if c.isalnum() else c for c in form)


class Pseudonyms:
    """Replaces the personal data of a text. ``key`` decides all pseudonyms and must be kept secret."""

    def __init__(self, key: str) -> None:
        self._permuted = Permuter(key)

    def _number(self, digits: str, purpose: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        n = len(digits)
        new = self._permuted(int(digits), 10**n, purpose, lambda v: valid(str(v).zfill(n)))
        return str(new).zfill(n)

    def _signs(self, text: str, purpose: str) -> str:
        """Permute letters and digits, each within its own kind; others stay."""
        hexed = all(c in "0123456789abcdef" for c in text)
        kinds = [
            "0123456789abcdef" if hexed else next((k for k in (DIGITS, LOWER, LOWER.upper()) if c in k), c) for c in text
        ]
        purpose = f"{purpose}:{'x' if hexed else ''.join(k[0] for k in kinds)}"
        values, sizes = [k.index(c) for c, k in zip(text, kinds, strict=True)], list(map(len, kinds))
        if len(text) * 6 > MOST_BITS:
            return "".join(k[v] for k, v in zip(kinds, self._permuted.signs(values, sizes, purpose), strict=True))
        value = 0
        for own, size in zip(values, sizes, strict=True):
            value = value * size + own
        value = self._permuted(value, math.prod(sizes), purpose)
        out = []
        for kind in reversed(kinds):
            value, k = divmod(value, len(kind))
            out.append(kind[k])
        return "".join(reversed(out))

    def email(self, found: str) -> str | None:
        """The mailbox and the host's own name change; the last two parts of the domain stay."""
        address = found.lstrip(".")
        box, _, host = address.partition("@")
        if not box:
            return None
        parts = host.split(".")
        own, domain = ".".join([box, *parts[:-2]]), ".".join(parts[-2:])
        new = self._signs(own, f"email:{domain}")
        return f"{found[: -len(address)]}{new[: len(box)]}@{new[len(box) + 1 :]}{'.' if len(parts) > 2 else ''}{domain}"

    def iban(self, found: str) -> str | None:
        code = found.replace(" ", "")
        if _iban_rest(code) != 1:
            return None
        account = self._signs(code[4:], f"iban:{code[:2]}")
        check = 98 - _iban_rest(f"{code[:2]}00{account}")
        return _refill(found, f"{code[:2]}{check:02}{account}")

    def secret(self, found: str) -> str | None:
        """Long runs with letters and at least four digits; words joined by hyphens are left alone."""
        if sum(c in DIGITS for c in found) < 4 or not any(c.isalpha() for c in found):
            return None
        return self._signs(found, "secret")

    def date(self, found: str) -> str | None:
        sign = next(c for c in found if not c.isdigit())
        parts = found.split(sign)
        orders = ["ymd"] if len(parts[0]) == 4 else ["dmy", "mdy"]
        for order in orders:
            read = dict(zip(order, map(int, parts), strict=True))
            try:
                day = dt.date(read["y"], read["m"], read["d"]).toordinal()
            except ValueError:
                continue
            for first, last in SPANS:
                if not first <= day <= last:
                    continue
                new = dt.date.fromordinal(first + self._permuted(day - first, last - first + 1, "date"))
                values = {"y": new.year, "m": new.month, "d": new.day}
                padded = all(len(p) > 1 for p in parts)
                return sign.join(f"{values[c]:02}" if padded else str(values[c]) for c in order)
        return None

    def ip(self, found: str) -> str | None:
        parts = [int(p) for p in found.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self._permuted(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))

    def social(self, found: str) -> str | None:
        def valid(d: str) -> bool:
            return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

        digits = found.replace("-", "")
        return _refill(found, self._number(digits, "social", valid)) if valid(digits) else None

    def card(self, found: str) -> str | None:
        """Card numbers that pass the Luhn check keep their first digit and get a new check digit."""
        digits = "".join(c for c in found if c.isdigit())
        if _luhn(digits) or len(set(digits)) == 1:
            return None
        body = digits[0] + self._number(digits[1:-1], f"card:{digits[0]}")
        return _refill(found, f"{body}{-_luhn(body + '0') % 10}")

    def phone(self, found: str) -> str | None:
        """Eight to fifteen digits; the country code stays, and so does a zero before the area.

        The rest is permuted alike in both forms, so a number with its country
        code stays linked to the same number as dialled within the country.
        """
        digits = "".join(c for c in found if c.isdigit())
        if not 8 <= len(digits) <= 15:
            return None
        code = _COUNTRY.match(digits) if found[0] == "+" else None
        start = code.end() if code else 0
        start += digits[start] == "0"
        own = digits[start:]
        plain = own[0] in "01"
        return _refill(found, digits[:start] + self._number(own, "phone", lambda d: (d[0] in "01") == plain))

    def __call__(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and the number of values replaced."""
        if not _MAYBE.search(text):
            return text, 0
        out, at, n = [], 0, 0
        while match := _ANY.search(text, at):
            length, value = self._replaced(match[0], match.lastgroup if match.lastgroup in FORMS else "date")
            end = match.start() + length
            out += [text[at : match.start()], text[match.start() : end] if value is None else value]
            at, n = end, n + (value is not None)
        return "".join([*out, text[at:]]), n

    def _replaced(self, found: str, kind: str) -> tuple[int, str | None]:
        """How much of the start of ``found`` is settled, and its pseudonym if it is a value.

        What fails one form's check may still be another's value, and so may a
        part that ends between two groups of digits. If no part is a value, one
        may still begin at the second group.
        """
        cuts = [m.start() for m in re.finditer(r"[ .\-]", found)]
        if kind == "card" and found[0] in "2345":
            # Most card numbers have a length that their first digits tell; more digits belong to something else.
            usual = 15 if found.replace(" ", "").replace("-", "")[:2] in ("34", "37") else 16
            for end in cuts:
                if sum(c.isdigit() for c in found[:end]) == usual and (value := self.card(found[:end])) is not None:
                    return end, value
        if (value := getattr(self, kind)(found)) is not None:
            return len(found), value
        for end in [len(found), *reversed(cuts)]:
            for other, form in _GROUPED.items():
                if (other != kind or end < len(found)) and form.fullmatch(found, 0, end) and (value := getattr(self, other)(found[:end])) is not None:
                    return end, value
        return cuts[0] if cuts and kind in _GROUPED else len(found), None


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``.

    Null texts stay null, texts without such data stay as they are; both have
    0. An input column named ``n_replaced`` is replaced. Whoever knows ``key``
    can undo the pseudonyms; an empty one is refused.
    """
    Permuter(key)

    @F.arrow_udf("struct<text:string,n:bigint>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        change = Pseudonyms(key)
        for batch in batches:
            rows = [(None, 0) if t is None else change(t) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["text", "n"]
            )

    kept = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(*kept, replaced.asNondeterministic()(text).alias("_new"))
    return found.select(*[F.col("_new.text").alias(c) if c == text else F.col(c) for c in kept], F.col("_new.n").alias("n_replaced"))
