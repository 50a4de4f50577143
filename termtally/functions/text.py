"""Column expressions for decoding bytes and splitting text into lines and terms.

Terms are not normalized: case, punctuation and Unicode form are preserved, and only ASCII whitespace delimits them.
"""

import gzip

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, LF, vertical tab, form feed and CR: exactly what \s matches in a Java regex.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def split_terms(text: Column | str) -> Column:
    """Tokenize text on whitespace, preserving order and duplicates. Null or blank text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on LF, CRLF or CR. The final line terminator is optional, and empty text yields an empty array."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)


def split_line_terms(text: Column | str) -> Column:
    """Extract one term per non-blank line, trimming each line but preserving its internal whitespace."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"\S(?:[^\r\n]*\S)?"), 0
    )


def trim_ascii(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def has_whitespace(text: Column | str) -> Column:
    """Check whether the text contains any ASCII whitespace."""
    return F.regexp_like(text, F.lit(r"\s"))


def is_packed(file_name: Column | str) -> Column:
    """Check whether a file name has the gzip extension."""
    return F.endswith(file_name, F.lit(".gz"))


def decompress_content(file_name: Column | str, content: Column) -> Column:
    """Decompress the content of ``.gz`` files and return other content unchanged.

    Spark has no built-in gzip function, so compressed files go through a Python UDF. Other content stays in the JVM.
    """

    @F.arrow_udf("binary")
    def gunzip(compressed: pa.Array) -> pa.Array:
        return pa.array(
            [data and gzip.decompress(data) for data in compressed.to_pylist()],
            pa.binary(),
        )

    return F.coalesce(gunzip(F.when(is_packed(file_name), content)), content)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD and stripping a leading byte order mark."""
    return F.regexp_replace(
        F.make_valid_utf8(content.cast("string")), r"\A\x{FEFF}", ""
    )
