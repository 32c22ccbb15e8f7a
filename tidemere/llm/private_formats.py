"""Supported PII formats, with the rules to parse each value into integer symbols and rebuild it from them.

Any combination of symbols yields a valid value of the same kind and layout. Symbols exclude separators
and letter case, so different notations of the same value have the same symbols.
"""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemere.llm.frames import bind_once

_ALPHANUMERIC = "[0-9A-Za-z]"
_NUMBER_START = r"(?<![0-9]\.)"
_NUMBER_END = rf"(?!{_ALPHANUMERIC}|\.[0-9])"


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate two string arrays in alternating order. `segments` has one more element than `insertions`."""
    return F.array_join(
        F.zip_with(
            segments,
            insertions,
            lambda segment, insertion: F.concat_ws("", segment, insertion),
        ),
        "",
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_ints(value: Column, pattern: str = "[0-9]") -> Column:
    return _extract_all(value, pattern).cast("array<int>")


def _replace_matches(
    value: Column, replacements: Column, pattern: str = "[0-9]"
) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    return interleave(F.split(value, pattern), replacements.cast("array<string>"))


def _decimal_radices(symbols: Column) -> Column:
    return F.array_repeat(F.lit(10), F.size(symbols))


class Format(ABC):
    """Base class for PII formats. `pattern` matches candidates at the start of a word and has no capturing groups."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Return whether a candidate passes the checks that the regex can't express."""
        return F.lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the sensitive part of a valid value as an array of integers."""

    def radices(self, value: Column) -> Column:
        """Return the number of possible values for each symbol."""
        return _decimal_radices(self.symbols(value))

    @abstractmethod
    def write(self, value: Column, symbols: Column) -> Column:
        """Rebuild `value` with its sensitive part replaced by `symbols`."""


class _AlphanumericFormat(Format):
    """Base class for formats that map digits to digits and letters to letters of the same case.

    The `hidden` regex captures the prefix, the sensitive part to replace, and the suffix.
    """

    hidden: str

    def _part(self, value: Column, group: int) -> Column:
        return F.regexp_extract(value, rf"\A{self.hidden}\z", group)

    @staticmethod
    def _alphabet_start(char: Column) -> Column:
        return (
            F.when(char <= "9", ord("0"))
            .when(char <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    def symbols(self, value: Column) -> Column:
        return F.transform(
            _extract_all(self._part(value, 2), _ALPHANUMERIC),
            lambda char: F.ascii(char) - self._alphabet_start(char),
        )

    def radices(self, value: Column) -> Column:
        return F.transform(
            _extract_all(self._part(value, 2), _ALPHANUMERIC),
            lambda char: F.when(char <= "9", 10).otherwise(26),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        prefix, sensitive_part, suffix = (
            self._part(value, group) for group in (1, 2, 3)
        )
        starts = F.transform(
            _extract_all(sensitive_part, _ALPHANUMERIC), self._alphabet_start
        )
        chars = F.zip_with(
            starts, symbols, lambda start, symbol: F.char(start + symbol)
        )
        return F.concat(
            prefix, _replace_matches(sensitive_part, chars, _ALPHANUMERIC), suffix
        )


class Email(_AlphanumericFormat):
    """Email addresses. The domain is preserved."""

    kind = "email"
    pattern = r"[0-9A-Za-z][0-9A-Za-z._%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    hidden = "()([^@]*)(@.*)"


class Secret(_AlphanumericFormat):
    """Access keys with a known prefix, and values assigned to names like `password`. The prefix or name is preserved."""

    kind = "secret"
    _KEY_ID = "A[KS]IA"
    _TOKEN = "gh[pousr]_|xox[abps]-|[sr]k_live_"
    _ASSIGNMENT = (
        r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?(?:= ?[\"']?|: ?[\"'])"
    )
    pattern = (
        rf"{_KEY_ID}[0-9A-Z]{{16}}(?!{_ALPHANUMERIC})|(?:{_TOKEN})[0-9A-Za-z-]{{16,}}+"
        rf"|{_ASSIGNMENT}[!#-&(-~]{{5,}}{_ALPHANUMERIC}[\"']?"
    )
    hidden = f"({_KEY_ID}|{_TOKEN}|{_ASSIGNMENT})(.*)()"


class Card(Format):
    """Payment card numbers that pass the Luhn check. The first digit is preserved and the check digit is recomputed.

    Numbers starting with 7 to 9, used by fuel cards and several national schemes, must have 16 digits.
    """

    kind = "card"
    pattern = (
        rf"{_NUMBER_START}(?:[2-9][0-9]{{3}}(?:[0-9]{{12}}|(?:[ -][0-9]{{4}}){{3}})"
        rf"|[2-6][0-9]{{3}}(?:[0-9]{{9,15}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}})){_NUMBER_END}"
    )

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            return (
                F.when(position % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return F.aggregate(
            F.transform(F.reverse(digits), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_ints(value)) % 10 == 0

    def symbols(self, value: Column) -> Column:
        return bind_once(
            _extract_ints(value), lambda digits: F.slice(digits, 2, F.size(digits) - 2)
        )

    def write(self, value: Column, symbols: Column) -> Column:
        payload = F.concat(F.slice(_extract_ints(value), 1, 1), symbols)
        return _replace_matches(
            value,
            F.array_append(
                payload, F.pmod(-self._luhn_sum(F.array_append(payload, 0)), F.lit(10))
            ),
        )


class Iban(Format):
    """IBANs that pass the mod-97 check. Letters are preserved and the check digits are recomputed."""

    kind = "iban"
    pattern = (
        "[A-Z]{2}(?!0[01]|99)[0-9]{2}(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: [0-9]{1,3})?)"
        + _NUMBER_END
    )

    @staticmethod
    def _remainder(value: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            shifted = remainder * F.when(char <= "9", 10).otherwise(100)
            return (shifted + F.conv(char, 36, 10).cast("int")) % 97

        rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
        return F.aggregate(
            _extract_all(rotated, _ALPHANUMERIC), F.lit(0), update_remainder
        )

    def is_valid(self, value: Column) -> Column:
        return self._remainder(value) == 1

    def symbols(self, value: Column) -> Column:
        return _extract_ints(F.substr(value, F.lit(5)))

    def write(self, value: Column, symbols: Column) -> Column:
        country = F.left(value, F.lit(2))

        def build_iban(account: Column) -> Column:
            check_digits = 98 - self._remainder(F.concat(country, F.lit("00"), account))
            return F.format_string("%s%02d%s", country, check_digits, account)

        return bind_once(
            _replace_matches(F.substr(value, F.lit(5)), symbols), build_iban
        )


class SocialSecurityNumber(Format):
    """US Social Security numbers in the issuable range: no part is zero, and the area is not 666 or above 899."""

    kind = "ssn"
    pattern = rf"{_NUMBER_START}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_NUMBER_END}"

    def symbols(self, value: Column) -> Column:
        return bind_once(
            _extract_ints(value, "[0-9]+"),
            lambda parts: F.array(
                parts[0] - F.when(parts[0] > 666, 2).otherwise(1),
                parts[1] - 1,
                parts[2] - 1,
            ),
        )

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def write(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + F.when(symbols[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class NorthAmericanPhone(Format):
    """Ten-digit phone numbers. The +1 prefix is preserved, and is optional if area code and exchange start with 2 to 9.

    Other leading digits can't be dialled, but a mistyped number can still identify a person, so it gets a
    similarly invalid pseudonym.
    """

    kind = "phone"
    _ANY, _VALID = "[0-9]{3}", "[2-9][0-9]{2}"
    pattern = (
        rf"{_NUMBER_START}(?:\+1[ .-]?(?:\({_ANY}\)|{_ANY})[ .-]?{_ANY}[ .-]?"
        rf"|(?:\({_VALID}\) ?|{_VALID}[ .-]){_VALID}[ .-])[0-9]{{4}}{_NUMBER_END}"
    )

    @staticmethod
    def _by_digit(
        value: Column, valid_lead: int, invalid_lead: int, other: int
    ) -> Column:
        def map_digit(digit: Column, position: Column) -> Column:
            return (
                F.when(~position.isin(0, 3), other)
                .when(digit >= 2, valid_lead)
                .otherwise(invalid_lead)
            )

        return F.transform(F.slice(_extract_ints(value), -10, 10), map_digit)

    def _least_digits(self, value: Column) -> Column:
        return self._by_digit(value, valid_lead=2, invalid_lead=0, other=0)

    def symbols(self, value: Column) -> Column:
        return F.zip_with(
            F.slice(_extract_ints(value), -10, 10),
            self._least_digits(value),
            lambda digit, offset: digit - offset,
        )

    def radices(self, value: Column) -> Column:
        return self._by_digit(value, valid_lead=8, invalid_lead=2, other=10)

    def write(self, value: Column, symbols: Column) -> Column:
        digits = F.zip_with(
            symbols, self._least_digits(value), lambda symbol, offset: symbol + offset
        )
        return _replace_matches(
            value, F.concat(_extract_ints(value, r"(?<=\+)1"), digits)
        )


class InternationalPhone(Format):
    """Phone numbers with a plus sign and 8 to 15 digits. The first two digits (country or region) are preserved."""

    kind = "phone"
    pattern = rf"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?[0-9]){{7,14}}{_NUMBER_END}"

    def symbols(self, value: Column) -> Column:
        return F.slice(_extract_ints(value), 3, 13)

    def write(self, value: Column, symbols: Column) -> Column:
        return _replace_matches(
            value, F.concat(F.slice(_extract_ints(value), 1, 2), symbols)
        )


class IpAddress(Format):
    """IPv4 addresses. Each octet is a symbol from 0 to 255, so the string length can change."""

    kind = "ip"
    _OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    pattern = rf"{_NUMBER_START}{_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}"

    def symbols(self, value: Column) -> Column:
        return _extract_ints(value, "[0-9]+")

    def radices(self, value: Column) -> Column:
        return F.lit([256] * 4)

    def write(self, value: Column, symbols: Column) -> Column:
        return _replace_matches(value, symbols, "[0-9]+")


class Date(Format):
    """Calendar dates from 1900 to 2100, in any of the `_NOTATIONS`.

    This range has exactly 142 * 517 days, so a date is encoded as two symbols. In notations with a month name,
    the day is always written back without a leading zero.
    """

    kind = "date"
    _MONTHS = "January February March April May June July August September October November December".split()
    _YEAR, _TWO, _MONTH = (
        "(?:19[0-9]{2}|20[0-9]{2}|2100)",
        "[0-9]{2}",
        f"(?:{'|'.join(_MONTHS)})",
    )
    _NOTATIONS = {
        "yyyy-MM-dd": f"{_YEAR}-{_TWO}-{_TWO}",
        "yyyy/MM/dd": f"{_YEAR}/{_TWO}/{_TWO}",
        "MM/dd/yyyy": f"{_TWO}/{_TWO}/{_YEAR}",
        "dd.MM.yyyy": rf"{_TWO}\.{_TWO}\.{_YEAR}",
        "d MMMM yyyy": f"[0-9]{{1,2}} {_MONTH} {_YEAR}",
        "MMMM d, yyyy": f"{_MONTH} [0-9]{{1,2}}, {_YEAR}",
    }
    pattern = rf"(?=[0-9A-S]){_NUMBER_START}(?:{'|'.join(_NOTATIONS.values())})(?:(?=T[0-9])|{_NUMBER_END})"
    _FIRST_DAY = datetime.date(1900, 1, 1)
    _RADICES = (142, 517)

    def _day(self, value: Column) -> Column:
        month = F.array_position(
            F.lit(self._MONTHS), F.regexp_extract(value, "[A-Za-z]+", 0)
        )
        year, day = (
            F.regexp_extract(value, rf"\b[0-9]{{{digits}}}\b", 0)
            for digits in ("4", "1,2")
        )
        slashes_normalised = F.translate(
            F.regexp_replace(value, "(..)/(..)/(....)", "$3-$1-$2"), "/", "-"
        )
        iso_date = F.regexp_replace(
            slashes_normalised, r"(..)\.(..)\.(....)", "$3-$2-$1"
        )
        return (
            F.when(month > 0, F.concat_ws("-", year, month, day))
            .otherwise(iso_date)
            .try_cast("date")
        )

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def symbols(self, value: Column) -> Column:
        day_offset = F.datediff(self._day(value), F.lit(self._FIRST_DAY))
        radix = self._RADICES[1]
        return F.array(F.floor(day_offset / radix).cast("int"), day_offset % radix)

    def radices(self, value: Column) -> Column:
        return F.lit([*self._RADICES])

    def write(self, value: Column, symbols: Column) -> Column:
        new_date = F.date_add(
            F.lit(self._FIRST_DAY), symbols[0] * self._RADICES[1] + symbols[1]
        )
        formatted = (
            F.when(value.rlike(pattern), F.date_format(new_date, fmt))
            for fmt, pattern in self._NOTATIONS.items()
        )
        return F.coalesce(*formatted)


FORMATS = (
    Secret(),
    Email(),
    Iban(),
    NorthAmericanPhone(),
    InternationalPhone(),
    Card(),
    SocialSecurityNumber(),
    IpAddress(),
    Date(),
)
