"""Path expressions. Paths are relative to a storage root and use '/' between components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def basename(path: str | Column) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_c(path), "/", -1)


def parent_folder(path: str | Column) -> Column:
    """The folder of a file: the path up to its last '/', or '.' for a file at the root."""
    p = _c(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"(?s)^(.*)/[^/]*\z", 1)).otherwise(F.lit("."))


def is_raw_file(path: str | Column) -> Column:
    """True for raw camera files: the name ends in '.orf' in any case."""
    return F.lower(_c(path)).endswith(".orf")


def sidecar_jpeg(path: str | Column) -> Column:
    """The sidecar JPEG of a raw file: a final upper-case '.ORF' becomes '.JPG'; other paths stay."""
    return F.regexp_replace(_c(path), r"\.ORF\z", ".JPG")


def under_root(root: str | Column, path: str | Column) -> Column:
    """Root prefix followed by the relative path; null when either is null."""
    return F.concat(_c(root), _c(path))


def fingerprint_line(path: str | Column, md5: str | Column) -> Column:
    """One line of a folder fingerprint: ``<basename>:<md5>`` and a newline; null when md5 is null."""
    return F.concat(basename(path), F.lit(":"), _c(md5), F.lit("\n"))


def component_prefixes(path: str | Column) -> Column:
    """Every prefix of ``path`` that ends in '/', shortest first, as an array."""
    parts = F.split(_c(path), "/")
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
