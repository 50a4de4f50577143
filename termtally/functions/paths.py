"""Column expressions for parsing ``/``-separated file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def parent_name(path: Column | str) -> Column:
    """Return the parent directory name, or null if the path has no parent."""
    return F.get(F.reverse(F.split(path, "/")), 1)


def is_hidden(path: Column | str) -> Column:
    """Check whether any path segment starts with ``.`` or ``_``."""
    return F.regexp_like(path, F.lit(r"(\A|/)[._]"))


def percent_decode(uri: Column | str) -> Column:
    """Percent-decode a file URI. Unlike in form decoding, ``+`` is preserved."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(uri: Column | str, root: str) -> Column:
    """Return the path of a file URI relative to ``root``, which must be an absolute path without a scheme."""
    # Strip the scheme first because it has several forms, such as file:/ and file:///.
    return F.substr(
        F.regexp_replace(percent_decode(uri), r"^[^:]*:(//[^/]*)?", ""),
        F.lit(len(root) + 2),
    )
