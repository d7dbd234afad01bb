"""Column expressions for relative file paths with `/` separators."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def has_suffix(path: Column, *suffixes: str) -> Column:
    """Check whether the path ends with any of the suffixes (case-sensitive)."""
    return reduce(or_, map(path.endswith, suffixes))


def is_normalized_path(path: Column) -> Column:
    """Check that the path is in canonical form, with no empty, `.` or `..` segments."""
    return ~F.arrays_overlap(F.split(path, "/"), F.lit(["", ".", ".."]))


def with_extension(path: Column, extension: str) -> Column:
    """Replace only the last extension."""
    return F.concat(F.regexp_replace(path, r"\.[^./]*\z", ""), F.lit(extension))


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether the full path matches a glob, where `*` matches any characters except `/`."""
    literals = pattern.split("*")
    regex = "[^/]*".join(re.escape(literal) for literal in literals)
    # Also check the literal prefix and suffix so that Parquet scans can skip row groups.
    affixes_match = path.startswith(literals[0]) & path.endswith(literals[-1])
    return affixes_match & path.rlike(rf"\A{regex}\z")


def page_folder(pdf_path: Column) -> Column:
    """Return the directory for a PDF's pages: its path with every `.pdf` removed from the name."""
    return F.regexp_replace(pdf_path, r"\.pdf(?=[^/]*\z)", "")


def page_path(pdf_path: Column, page_no: Column) -> Column:
    """Build the path for one page: page 7 of `x/a.pdf` is `x/a/a.pdf_007.pdf`."""
    return F.format_string(
        "%s/%s_%03d.pdf", page_folder(pdf_path), file_name(pdf_path), page_no
    )
