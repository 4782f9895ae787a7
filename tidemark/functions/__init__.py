"""Column-level functions: pure `Column -> Column` expressions, all JVM-side built-ins."""

from tidemark.functions.dates import (
    age_years,
    birth_date,
    iso_instant,
    utc_day,
    utc_hour,
)
from tidemark.functions.text import (
    canonical_uuid,
    email_domain,
    full_address,
    full_name,
    is_uuid,
    sha256_hex,
)

__all__ = [
    "age_years", "birth_date", "iso_instant", "utc_day", "utc_hour", "canonical_uuid",
    "email_domain", "full_address", "full_name", "is_uuid", "sha256_hex",
]
