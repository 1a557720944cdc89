"""Text normalization and URL parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, trim


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces. Tabs and other whitespace are preserved."""
    return lower(trim(text))


def extract_query_parameter(url: Column, name: str) -> Column:
    """Return the first value of a URL query parameter, undecoded, or null if missing or empty.

    Unlike ``parse_url``, this accepts the malformed URLs that browsers send.
    """
    pattern = rf"\A[^#?]*\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)"
    return nullif(regexp_extract(url, pattern, 1), lit(""))
