"""Python forms of column rules, for callers that need a UDF.

The native expressions in :mod:`tripworks.functions.trips` are the fast
path; these Arrow-batched versions give the same answers.  Executors must
be able to import this package: install it there, pass it with
``--py-files``, or call :func:`tripworks.session.ship_package` first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def base_id_text(base: str | None) -> str | None:
    """Coded base id of one value (see :func:`tripworks.functions.base_id`)."""
    if base is None:
        return None
    rest = base[1:].strip(" ")
    if not rest or not all("0" <= c <= "9" for c in rest):
        return None
    n = int(rest)
    if n >= 2 ** 63:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return prefix + format(n, "03x")


@pandas_udf(StringType())
def base_id_udf(bases: pd.Series) -> pd.Series:
    """Arrow-batched UDF form of the coded base id."""
    return bases.map(lambda b: None if b is None or b != b else base_id_text(b))
