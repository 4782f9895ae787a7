"""Name normalisation for matching people across profile ids.

Spark has no Unicode normalisation built-in, so this one step runs as an Arrow-batched
pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def name_key(c: Column) -> Column:
    """NFKC, case folding, trimming and single blanks make the matching key of a full name; '' when nothing but white space remains.

    The UDF body is built here so that it is shipped to executors by value and needs only
    the standard library there.
    """

    def _key(s):
        import re as _re
        import unicodedata as _ud

        def one(t):
            return _re.sub(r"\s+", " ", _ud.normalize("NFKC", t).casefold()).strip()

        return s.map(one, na_action="ignore")

    return pandas_udf(_key, StringType())(c)
