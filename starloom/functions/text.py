"""String expressions for profile fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    sha1,
    sha2,
    substring_index,
    translate,
    trim,
    when,
)


def join_words(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space. Return null if either is null, so missing values are not hidden."""
    return concat(first, lit(" "), second)


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(text) == ""


def has_at_sign(email: Column | str) -> Column:
    """Check whether an email address contains @. This is the feed's only email validation."""
    return contains(email, lit("@"))


def email_domain(email: Column | str) -> Column:
    """Return the trimmed, lowercase domain after the last @, or null if it is missing or empty."""
    domain = lower(trim(substring_index(email, "@", -1)))
    return when(has_at_sign(email), nullif(domain, lit("")))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null, in the given order."""
    name_exprs = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in columns)
    return expr(f"concat_ws(',', {name_exprs})")


def digest_checks() -> dict[str, Column]:
    """Return a predicate per login digest column, checking that it matches the hash of password + salt."""
    salted_password = concat("password", "salt")
    expected = {
        "md5": md5(salted_password),
        "sha1": sha1(salted_password),
        "sha256": sha2(salted_password, 256),
    }
    return {
        name: translate(name, "ABCDEF", "abcdef") == digest
        for name, digest in expected.items()
    }


def format_mask(text: Column | str) -> Column:
    """Build a format mask by replacing digits with 9 and letters with A: 'AB1 2CD' becomes 'AA9 9AA'."""
    return regexp_replace(regexp_replace(text, r"\p{L}", "A"), r"\p{Nd}", "9")
