"""Deterministic surrogate keys for dimension versions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def version_key(entity: str, natural_key: Column | str, start_ts: Column | str) -> Column:
    """A string key for one version of one entity.

    It hashes the entity name, the natural key and the version's start
    instant, so it is unique per version, identical on every rerun, and
    independent of any other row.
    """
    nk = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    st = F.col(start_ts) if isinstance(start_ts, str) else start_ts
    return F.sha2(F.concat_ws("|", F.lit(entity), nk.cast("string"),
                              F.unix_micros(st).cast("string")), 256)
