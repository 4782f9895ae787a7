"""Text functions of the profile projections: names, addresses, domains, digests, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A profile key is a hyphenated 8-4-4-4-12 hexadecimal UUID, in any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def full_name(last: Column, first: Column) -> Column:
    """Last name, one space, first name; null parts are skipped, '' when both are null."""
    return F.concat_ws(" ", last, first)


def full_address(city: Column, state: Column, country: Column) -> Column:
    """City, state and country joined by ', ', null parts skipped."""
    return F.concat_ws(", ", city, state, country)


def email_domain(email: Column) -> Column:
    """Text after the first '@' up to the next '@' or the end.

    Case and spaces are kept; 'x@' gives '', an address without '@' or a null address
    gives null. `get` returns null for a missing piece instead of raising under ANSI mode.
    """
    return F.get(F.split(email, "@"), 1)


def sha256_hex(c: Column) -> Column:
    """Lower-case SHA-256 hex digest of the UTF-8 text; null stays null.

    Unsalted and not normalised: this pseudonymises, it neither encrypts nor anonymises.
    """
    return F.sha2(c, 256)


def is_uuid(c: Column) -> Column:
    """True when the text is a hyphenated 8-4-4-4-12 hex UUID (any case); null for null."""
    return c.rlike(UUID_PATTERN)


def canonical_uuid(c: Column) -> Column:
    """Lower-cased UUID when the text is one, else null, so a malformed key can be dropped."""
    return F.when(is_uuid(c), F.lower(c))
