"""Built-in column expressions for names, keys, sizes and write order.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes in one "MB" as the upload and listing messages print it (a mebibyte).
MIB = 1048576

#: Default key prefix under which archive members are stored.
RAW_PREFIX = "raw-data/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_mib(size_bytes: str | Column) -> Column:
    """Size in MiB to one decimal, ties to even, as Python's ``:.1f`` prints it.

    ``n / 2**20`` is exact in a double, and ``bround`` rounds half to even,
    so the result equals the formatted value for every size below petabytes.
    Round a summed byte count once; never sum rounded values.
    """
    return F.bround(_col(size_bytes).cast("double") / F.lit(float(MIB)), 1)


def is_blank(text: str | Column) -> Column:
    """True when the value is null, empty, or only white space (``\\s``)."""
    c = _col(text)
    return c.isNull() | c.rlike(r"^\s*$")


def is_folder_name(name: str | Column) -> Column:
    """A ZIP entry is a folder exactly when its name ends in '/'."""
    return _col(name).endswith("/")


def object_key(name: str | Column, prefix: str = RAW_PREFIX) -> Column:
    """The store key of a member: the prefix followed by the full member name.

    Nothing is trimmed, normalised or decoded; folders inside the name stay.
    """
    return F.concat(F.lit(prefix), _col(name))


def has_unsafe_segment(name: str | Column) -> Column:
    """True when the name, split on '/', has an empty, '.' or '..' segment.

    Such a name could escape the store root or alias another key on a file
    system.  A backslash is an ordinary character, not a separator.
    """
    segments = F.split(_col(name), "/", -1)
    return F.exists(segments, lambda s: (s == "") | (s == ".") | (s == ".."))


def key_ancestors(key: str | Column) -> Column:
    """Every proper folder prefix of a key, without the trailing '/'.

    ``'a/b/c'`` gives ``['a', 'a/b']``.  A key clashes with another when one
    of them is among the other's ancestors: it would have to be a file and a
    folder at once.
    """
    segments = F.split(_col(key), "/", -1)
    depth = F.size(segments)
    return F.when(depth <= 1, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), depth - 1),
            lambda n: F.array_join(F.slice(segments, 1, n), "/"),
        )
    )


def top_folder(name: str | Column) -> Column:
    """The name up to, not including, its first '/', or the whole name."""
    return F.substring_index(_col(name), "/", 1)


def write_order(*cols: str | Column) -> Column:
    """A struct that orders writes lexicographically by the given columns.

    Structs compare field by field, so ``max(write_order(...))`` picks the last
    write and ``max_by`` can carry its payload along in one aggregate.
    """
    return F.struct(*[_col(c) for c in cols])
