"""Order-insensitive comparison of query results (Spark and DuckDB) after normalising values."""

import json

import numpy as np
import pandas as pd


def _value(v, json_cols, c):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if np.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return str(sorted(v.items()))
    if isinstance(v, (list, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple):
            return str(sorted(items))
        return str(items)
    if c in json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return str(v)


def normalise(df: pd.DataFrame, json_cols=()) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str).replace("NaT", None)
        else:
            df[c] = df[c].map(lambda v, c=c: _value(v, json_cols, c))
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, json_cols=()):
    got = got[list(expected.columns)]
    a, b = normalise(got, json_cols), normalise(expected, json_cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in a.columns:
        diff = a[c].fillna("<null>") != b[c].fillna("<null>")
        assert not diff.any(), f"column {c} differs:\n{a[diff].head(3)}\n{b[diff].head(3)}"
