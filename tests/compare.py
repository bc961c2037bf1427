"""Compare a Spark result with a DuckDB result, ignoring row order."""

import datetime

import numpy as np
import pandas as pd


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("int64").where(col.notna(), None)
        elif col.dtype == object and len(col.dropna()) and isinstance(col.dropna().iloc[0], datetime.date):
            out[c] = pd.to_datetime(col).astype("datetime64[us]").astype("int64").where(col.notna(), None)
        elif col.dtype == object and len(col.dropna()) and isinstance(col.dropna().iloc[0], (bytes, bytearray)):
            out[c] = col.map(lambda b: None if b is None else bytes(b).hex())
    return out


def assert_same(spark_df, duck_rel_or_pdf, keys=None, rtol=1e-9, atol=1e-9, ordered=False):
    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    right = duck_rel_or_pdf.df() if hasattr(duck_rel_or_pdf, "df") else duck_rel_or_pdf
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    left, right = _normalise(left), _normalise(right)
    if not ordered:
        keys = keys or list(left.columns)
        left = left.sort_values(keys, na_position="first").reset_index(drop=True)
        right = right.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in left.columns:
        a, b = left[c], right[c]
        assert (a.isna().values == b.isna().values).all(), f"null mismatch in {c}"
        a, b = a[a.notna()], b[b.notna()]
        if len(a) == 0:
            continue
        if pd.api.types.is_numeric_dtype(a) or pd.api.types.is_bool_dtype(a):
            assert np.allclose(a.astype(float).values, b.astype(float).values, rtol=rtol, atol=atol), \
                f"values differ in {c}: {list(zip(a.values[:5], b.values[:5]))}"
        else:
            assert (a.astype(str).values == b.astype(str).values).all(), f"values differ in {c}"


def same_rows(df1, df2) -> bool:
    """The two Spark frames hold the same multiset of rows."""
    a, b = _normalise(df1.toPandas()), _normalise(df2.toPandas())
    if list(a.columns) != list(b.columns) or len(a) != len(b):
        return False
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    return a.astype(str).equals(b.astype(str))
