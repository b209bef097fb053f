"""User ids and profile URIs.

A profile URI is ``<prefix><decimal id>``, by default ``sn://id<id>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Prefix of profile URIs.
DEFAULT_PREFIX = "sn://id"

# A base-10 integer: optional sign, then ASCII digits, nothing else (no spaces).
_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Strict base-10 parse to BIGINT; NULL for anything but sign + ASCII digits or on overflow.

    ``try_cast`` alone would accept padded text such as ``' 7'``.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def uri_to_id(uri: Column | str, skip: int = 7) -> Column:
    """User id of a profile URI: drop the first ``skip`` characters, remove every '/', parse.

    The scheme is not checked, so ``SN://ID7`` gives 7; ``sn://id12/`` and ``sn://id1/2`` give 12.
    """
    rest = F.replace(F.substring(_col(uri), skip + 1, 1 << 30), F.lit("/"), F.lit(""))
    return parse_long(rest)


def profile_uri(user_id: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """``prefix`` followed by the id in plain decimal."""
    return F.concat(F.lit(prefix), _col(user_id).cast("string"))
