"""Stable pseudonyms that only the holder of a secret can link to values."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(value: Column, secret: str, purpose: str) -> Column:
    """A keyed digest (HMAC-SHA256, 40 hex digits) of a text column; null stays null.

    Equal values of one purpose get equal pseudonyms in every run with the same
    secret. Without it nobody can check a guess, so even the few possible client
    addresses stay hidden. The secret travels inside the function, where query plans
    and event logs don't print it; as a literal it would appear in both.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256")

    def keyed_digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(key, v.encode(), "sha256").hex()[:40], na_action="ignore")

    return F.pandas_udf(keyed_digest, "string")(value)
