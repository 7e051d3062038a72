"""Column expressions for commit records and their file entries."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMITTER_DATE = "commit.committer.date"

# Patterns for a commit URL's `owner/name` and for a file extension, plus the fallback extension.
REPOSITORY_PATTERN = r"repos/([^/]*/[^/]*)"
EXTENSION_PATTERN = r"\A[0-9a-z]+\z"
UNKNOWN_EXTENSION = "unknown"

# File statuses counted in statistics. Files with any other status only contribute to line counts.
COUNTED_STATUSES = ("added", "removed", "modified")


@dataclass(frozen=True)
class SiteCommitter:
    """The committer that the hosting site records for commits made in its web interface."""

    name: str = "GitHub"
    email: str = "noreply@github.example"


def repo_key(url: Column | str = "url") -> Column:
    """Extract `owner/name` from a commit URL, or return null if it contains no repository."""
    return F.get(F.regexp_extract_all(url, F.lit(REPOSITORY_PATTERN), 1), 0)


def pushed_from_site(site: SiteCommitter = SiteCommitter()) -> Column:
    """Return whether the commit was made in the hosting site's web interface. Never null."""
    committer = F.col("commit.committer")
    return committer["name"].eqNullSafe(site.name) & committer["email"].eqNullSafe(
        site.email
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Avoids `nullif`, which prevents nested column pruning."""
    return F.when(text != "", text)


def identity_key(text: Column | str) -> Column:
    """Trim and ASCII-lowercase a name or email address, returning null if the result is empty."""
    return ascii_lower(null_if_empty(F.trim(text)))


def author_address() -> Column:
    """Return the normalized email address that identifies a commit's author."""
    return identity_key("commit.author.email")


def file_extension(filename: Column | str) -> Column:
    """Return the suffix after the last dot if it is lowercase alphanumeric, else `unknown`."""
    suffix = F.substring_index(filename, ".", -1)
    has_dot = F.octet_length(suffix) < F.octet_length(filename)
    return F.when(has_dot & suffix.rlike(EXTENSION_PATTERN), suffix).otherwise(
        UNKNOWN_EXTENSION
    )


def distinct_extensions(filenames: Column | str = "files.filename") -> Column:
    """Return the distinct extensions in an array of filenames."""
    return F.array_distinct(F.transform(filenames, file_extension))


def status_indicators(status: Column) -> list[Column]:
    """Return a 0/1 indicator column for each status in `COUNTED_STATUSES`."""
    return [
        status.eqNullSafe(name).cast("long").alias(name) for name in COUNTED_STATUSES
    ]
